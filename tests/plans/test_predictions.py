"""Test predictions for row coverage on any input, holdout accuracy and data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.plans.events import prediction
from retailmart.plans.events import queries as events
from retailmart.plans.events import sql as events_sql
from retailmart.plans.retail import customers, recommendations
from retailmart.plans.retail import queries as retail
from retailmart.plans.retail import sql as retail_sql
from tests.support import (
    assert_rows,
    data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def larger_folder():
    """Return the path to a sample dataset large enough to evaluate accuracy."""
    return data_dir("sf0.01")


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def load_timed_events(folder):
    statement = (
        "SELECT session_id, event_ts, event_type FROM timed WHERE event_ts IS NOT NULL"
    )
    return (
        connect_duckdb(folder)
        .sql(f"WITH {events_sql.TIMED_EVENTS} {statement} ORDER BY 2")
        .fetchall()
    )


def load_sessions_without_early_purchase(folder):
    """Return the training and holdout sessions with no purchase in their first 120 seconds.

    Each split maps a session ID to (purchased, number of events in the first 120 seconds).
    """
    sessions, splits = defaultdict(list), ({}, {})
    for session_id, ts, event_type in load_timed_events(folder):
        sessions[session_id].append((ts, event_type))
    for session_id, session_events in sessions.items():
        start = session_events[0][0]
        early_events = [
            event_type
            for ts, event_type in session_events
            if ts - start <= timedelta(seconds=120)
        ]
        if session_id is not None and "purchase" not in early_events:
            purchased = any(
                event_type == "purchase" for _, event_type in session_events
            )
            splits[start >= datetime(2025, 4, 14)][session_id] = purchased, len(
                early_events
            )
    return splits


def test_propensity_covers_holdout_sessions_without_early_purchase(spark, folder):
    _, holdout = load_sessions_without_early_purchase(folder)
    result = events.session_purchase_propensity(spark, folder)
    range_checked = result.withColumn("probability", F.col("probability").between(0, 1))
    assert_rows(
        range_checked,
        [(session_id, label, True) for session_id, (label, _) in holdout.items()],
    )


def test_propensity_beats_event_count_baseline_and_is_calibrated(spark, larger_folder):
    train, holdout = load_sessions_without_early_purchase(larger_folder)
    ids, labels, probabilities = zip(
        *collect_sorted_rows(events.session_purchase_propensity(spark, larger_folder))
    )
    assert area_under_roc(labels, probabilities) > area_under_roc(
        labels, [holdout[s][1] for s in ids]
    )
    assert 0.5 < fmean(probabilities) / fmean(label for label, _ in train.values()) < 2


def test_propensity_ignores_events_after_observation_window(spark):
    def make_session(session_id, day, *later_types):
        start = datetime(2025, 4, day)
        return [
            (session_id, start, "search"),
            *((session_id, start + timedelta(0, 121), t) for t in later_types),
        ]

    purchase_steps = ["checkout", "purchase"]
    rows = [
        row
        for n in range(40)
        for row in make_session(f"s{n}", 1, *purchase_steps * (n % 2))
    ]
    rows += make_session("buyer", 20, *purchase_steps) + make_session("browser", 20)
    events_df = create_df(
        spark, "session_id string, event_ts timestamp, event_type string", rows
    )
    browser, buyer = collect_sorted_rows(
        prediction.predict_purchase_propensity(events_df, datetime(2025, 4, 14))
    )
    assert buyer[1:] == (True, browser[2])


def test_forecast_covers_one_week_for_every_known_event_type(spark, folder):
    counts = Counter(
        (event_type, ts.date()) for _, ts, event_type in load_timed_events(folder)
    )
    known_types = {
        event_type
        for event_type, day in counts
        if event_type is not None and day < date(2025, 4, 21)
    }
    week = [date(2025, 4, day) for day in range(21, 28)]
    result = events.event_volume_forecast(spark, folder)
    range_checked = result.withColumn("forecast", F.col("forecast").between(0, 1e9))
    assert_rows(
        range_checked,
        [(t, day, counts[t, day], True) for t in known_types for day in week],
    )


def test_forecast_error_is_comparable_to_seasonal_naive_baseline(spark, larger_folder):
    counts = Counter(
        (event_type, ts.date())
        for _, ts, event_type in load_timed_events(larger_folder)
    )
    rows = collect_sorted_rows(events.event_volume_forecast(spark, larger_folder))
    naive_error = sum(
        abs(actual - counts[event_type, day - timedelta(7)])
        for event_type, day, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        <= 1.25 * naive_error
    )


def test_forecast_uses_every_week_of_history(spark):
    def run_forecast(*weekly_counts):
        cutoff = date(2025, 4, 21)
        days = [
            cutoff - timedelta(7 * n)
            for n, c in enumerate(weekly_counts, 1)
            for _ in range(c)
        ]
        events_df = create_df(spark, "event_date date", zip([*days, date(1, 1, 1)]))
        result = prediction.forecast_volume(
            events_df.withColumn("event_type", F.lit("login")), cutoff
        )
        return collect_sorted_rows(result)[0][-1]

    assert run_forecast(50, 50, 50, 50, 50, 50, 50) == pytest.approx(50)
    assert run_forecast(50, 50, 50, 50, 50, 50, 10) != pytest.approx(50, rel=0.01)


def test_repeat_purchase_prediction_covers_all_customers_with_prior_orders(
    spark, folder
):
    prior_orders = defaultdict(set)
    repeat_customers = set()
    for order, customer, day, *_ in (
        connect_duckdb(folder).sql(retail_sql.STG_ORDERS).fetchall()
    ):
        if None not in (order, customer, day):
            if day < date(2025, 3, 31):
                prior_orders[customer].add(order)
            elif day <= date(2025, 4, 27):
                repeat_customers.add(customer)
    result = retail.repeat_purchase_prediction(spark, folder)
    range_checked = result.withColumn("probability", F.col("probability").between(0, 1))
    assert_rows(
        range_checked,
        [
            (c, len(orders), c in repeat_customers, True)
            for c, orders in prior_orders.items()
        ],
    )


def test_repeat_purchase_prediction_meets_baselines_without_data_leakage(
    spark, larger_folder
):
    orders = retail.stg_orders(spark, larger_folder)
    cutoff = date(2025, 3, 31)
    ids, order_counts, labels, probabilities = zip(
        *collect_sorted_rows(customers.predict_repeat_purchases(orders, cutoff))
    )
    assert (
        area_under_roc(labels, probabilities)
        >= area_under_roc(labels, order_counts) - 0.02
    )
    assert np.mean(np.subtract(probabilities, labels) ** 2) < np.var(labels)

    history_only = collect_sorted_rows(
        customers.predict_repeat_purchases(
            orders.filter(F.col("order_date") < cutoff), cutoff
        )
    )
    assert {row[0]: row[-1] for row in history_only} == pytest.approx(
        dict(zip(ids, probabilities)), abs=1e-6
    )


def test_every_product_gets_a_known_category(spark, folder):
    statement = (
        "SELECT product_id, min(nullif(category, '')) FROM raw_products GROUP BY 1"
    )
    expected = [
        row
        for row in connect_duckdb(folder).sql(statement).fetchall()
        if row[0] is not None
    ]
    result = retail.product_category_prediction(spark, folder)
    assert_rows(result.drop("predicted_category"), expected)
    assert {row[2] for row in collect_sorted_rows(result)} <= {
        category for _, category in expected
    } - {None}


def test_category_prediction_beats_majority_class_baseline(spark, larger_folder):
    result = retail.product_category_prediction(spark, larger_folder)
    rows = collect_sorted_rows(result.filter("category IS NOT NULL"))
    baseline_accuracy = max(
        Counter(category for _, category, _ in rows).values()
    ) / len(rows)
    assert (
        fmean(category == predicted for _, category, predicted in rows)
        > baseline_accuracy + 0.2
    )


def get_purchases_and_recommendations(spark, folder):
    """Return each customer's purchases before and after the cutoff, and their recommendations."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    statement = f"""SELECT customer_id, product_id, order_date < '2025-04-01'
        FROM ({retail_sql.STG_ORDERS}) JOIN raw_order_items USING (order_id)"""
    for customer, product, is_train in connect_duckdb(folder).sql(statement).fetchall():
        if None not in (customer, product, is_train):
            (train if is_train else holdout)[customer].add(product)
    for customer, rank, product in collect_sorted_rows(
        retail.product_recommendations(spark, folder)
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return train, holdout, recommended


def test_recommends_up_to_ten_products_purchased_only_by_other_customers(spark, folder):
    train, _, recommended = get_purchases_and_recommendations(spark, folder)
    assert recommended.keys() <= train.keys()
    for customer, purchased in train.items():
        eligible = set().union(*train.values()) - purchased
        actual = recommended[customer]
        assert (
            len(actual) == len(eligible.intersection(actual)) == min(10, len(eligible))
        )


def test_recommendations_beat_popularity_baseline(spark, larger_folder):
    train, holdout, recommended = get_purchases_and_recommendations(
        spark, larger_folder
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: [p for p in bestsellers if p not in purchased][:10]
        for c, purchased in train.items()
    }
    hits = [
        sum(not holdout[c].isdisjoint(rankings[c]) for c in train)
        for rankings in (recommended, baseline)
    ]
    assert hits[0] > 1.3 * hits[1]


def get_recommendations(spark, order_rows, item_rows, top_k):
    orders = create_df(spark, "order_id long, customer_id long", order_rows)
    items = create_df(spark, "order_id long, product_id long", item_rows)
    dated_orders = orders.withColumn("order_date", F.lit(date(2025, 1, 1)))
    return recommendations.recommend_products(
        dated_orders, items, date(2025, 4, 1), top_k
    )


def test_co_purchased_products_rank_above_popular_products(spark):
    similar_purchases = [
        (customer, product) for customer in range(8) for product in (1, 2, 3)
    ]
    popular_purchases = [
        (customer, product) for customer in range(10, 22) for product in (7, 8)
    ]
    purchases = [*similar_purchases, *popular_purchases, (99, 1), (99, 2)]
    result = get_recommendations(
        spark, [(customer, customer) for customer, _ in purchases], purchases, 2
    )
    assert_rows(result.filter("customer_id = 99"), [(99, 1, 3), (99, 2, 7)])


def test_order_with_many_customers_and_products_avoids_join_explosion(spark):
    hot_key_rows = [(1, n) for n in range(20_000)]
    result = get_recommendations(
        spark, [*hot_key_rows, (2, 0), (3, -1)], [*hot_key_rows, (2, -2), (3, -3)], 2
    )
    expected = [
        (customer, rank, rank - 4) for customer in range(1, 20_000) for rank in (1, 2)
    ]
    assert_rows(result, [*expected, (0, 1, -3), (-1, 1, 0), (-1, 2, 1)])
