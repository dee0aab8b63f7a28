"""Test approximate metrics against exact values, within each job's error bounds."""

from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from retailmart.plans.events import audience, queries, sql
from retailmart.plans.retail import queries as retail
from retailmart.plans.retail import sql as retail_sql
from retailmart.streaming import queries as streaming
from tests.support import assert_rows, connect_duckdb, collect_sorted_rows


def assert_estimates_within_tolerance(result, exact_rows, rel_tol, abs_tol):
    """Assert that rows match, allowing a relative or absolute tolerance on the last column."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_sorted_rows(result), exact_rows)
    )
    assert estimates.keys() == exact_counts.keys()
    for key, expected in exact_counts.items():
        assert abs(estimates[key] - expected) <= max(rel_tol * expected, abs_tol), key


def query_timed_events(folder, statement):
    return connect_duckdb(folder).sql(f"WITH {sql.TIMED_EVENTS} {statement}").fetchall()


def test_batch_and_streaming_daily_metrics_are_within_tolerance(spark, folder):
    exact_rows = connect_duckdb(folder).sql(sql.DAILY_METRICS_EXACT).fetchall()
    assert_estimates_within_tolerance(
        queries.daily_metrics_approx(spark, folder), exact_rows, 0.25, 3
    )
    assert_estimates_within_tolerance(
        streaming.stream_daily_metrics(spark, folder), exact_rows, 0.25, 3
    )


def test_audit_compares_published_estimates_with_exact_counts(spark, folder):
    published = {
        row[:2]: row[3]
        for row in collect_sorted_rows(queries.daily_metrics_approx(spark, folder))
    }
    expected = [
        (
            day,
            event_type,
            user_count,
            published[day, event_type],
            published[day, event_type] / user_count - 1,
        )
        for day, event_type, _, user_count in connect_duckdb(folder)
        .sql(sql.DAILY_METRICS_EXACT)
        .fetchall()
        if user_count
    ]
    assert_rows(queries.unique_users_estimate_audit(spark, folder), expected)


def test_daily_metrics_from_logs_are_within_tolerance(spark, folder):
    exact_rows = connect_duckdb(folder).sql(sql.EXACT_METRICS_OF_LOG_LINES).fetchall()
    assert_estimates_within_tolerance(
        queries.daily_event_metrics_job(spark, folder), exact_rows, 0.25, 3
    )


def test_summary_from_logs_is_within_tolerance(spark, folder):
    exact_rows = connect_duckdb(folder).sql(sql.EXACT_SUMMARY_OF_LOG_LINES).fetchall()
    assert_estimates_within_tolerance(
        queries.events_to_summary_job(spark, folder), exact_rows, 0.15, 3
    )


def test_metrics_after_day_rerun_are_within_tolerance(spark, folder):
    exact_rows = connect_duckdb(folder).sql(sql.EXACT_METRICS_AFTER_RERUN).fetchall()
    assert_estimates_within_tolerance(
        queries.metrics_day_rerun(spark, folder), exact_rows, 0.25, 3
    )


def test_unique_users_rollup_is_within_tolerance(spark, folder):
    exact_rows = connect_duckdb(folder).sql(sql.EXACT_USERS_BY_PERIOD).fetchall()
    assert_estimates_within_tolerance(
        queries.unique_users_rollup(spark, folder), exact_rows, 0.08, 2
    )


def test_audience_overlap_is_within_tolerance(spark, folder):
    users_by_type = defaultdict(set)
    for event_type, user in query_timed_events(
        folder, "SELECT event_type, user_id FROM timed"
    ):
        if event_type is not None and user is not None:
            users_by_type[event_type].add(user)
    overlaps = collect_sorted_rows(queries.audience_overlap(spark, folder))
    assert [row[:2] for row in overlaps] == list(combinations(sorted(users_by_type), 2))
    for a, b, union_size, intersection_size in overlaps:
        tolerance = max(0.08 * len(users_by_type[a] | users_by_type[b]), 2)
        assert abs(union_size - len(users_by_type[a] | users_by_type[b])) <= tolerance
        assert (
            abs(intersection_size - len(users_by_type[a] & users_by_type[b]))
            <= tolerance
        )


def test_heavy_hitters_are_reported_within_tolerance(spark, folder):
    users_by_week = defaultdict(list)
    statement = "SELECT date_trunc('week', event_date)::date, user_id FROM timed"
    for week, user in query_timed_events(folder, statement):
        if week is not None and user is not None:
            users_by_week[week].append(user)
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.heavy_users(spark, folder))
    }
    for week, users in users_by_week.items():
        assert all(
            (week, u) in reported
            for u in set(users)
            if users.count(u) >= 0.01 * len(users)
        )
    for (week, user), (event_count, week_total) in reported.items():
        assert week_total == len(users_by_week[week])
        assert abs(event_count - users_by_week[week].count(user)) <= 0.005 * week_total
        assert users_by_week[week].count(user) >= 0.005 * week_total


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = F.col("id")
    user_id = F.when(row_id % 100 == 0, "").otherwise((row_id % 300_000).cast("string"))
    events = spark.range(400_000).select(
        user_id.alias("user_id"),
        F.when(row_id < 200_000, "a").otherwise("b").alias("event_type"),
        F.date_add(F.lit("2025-03-03"), (row_id % 7).cast("int")).alias("event_date"),
    )
    ((_, _, union_size, intersection_size),) = collect_sorted_rows(
        audience.estimate_audience_overlaps(events)
    )
    assert (
        abs(union_size - 297_001) < 0.04 * 297_001
        and abs(intersection_size - 99_001) < 0.04 * 297_001
    )
    for *_, user_count in collect_sorted_rows(
        audience.roll_up_users(audience.build_daily_user_sketches(events))
    ):
        assert abs(user_count - 198_001) < 0.04 * 198_001
    ((_, heavy_hitter, count, _),) = collect_sorted_rows(
        audience.find_weekly_heavy_hitters(events)
    )
    assert heavy_hitter == "" and abs(count - 4000) < 0.005 * 400_000


def test_order_amount_quantiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for *_, day, status, amount in (
        connect_duckdb(folder).sql(retail_sql.FCT_ORDERS_FULL_BUILD).fetchall()
    ):
        if amount is not None:
            groups[day and day.replace(day=1), status].append(amount)
    result = collect_sorted_rows(retail.order_amount_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for month, status, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            ranked = enumerate(sorted(groups[month, status]), 1)
            assert value in [
                x for rank, x in ranked if abs(rank - q * count) <= 0.002 * count + 1
            ]
