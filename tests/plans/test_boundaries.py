"""Test each report's boundary conditions against hand-computed results.

All test data is synthetic, including the email addresses and the corrupted lines.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from retailmart.plans.events import queries as events
from retailmart.plans.retail import queries as retail
from retailmart.streaming import queries as streaming
from tests.support import assert_rows, collect_sorted_rows, write_raw_tables

MONDAY = datetime(2025, 3, 3)
SECOND = timedelta(seconds=1)
DAY = timedelta(1)
WEEK = timedelta(7)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_raw_tables(tmp_path / query.__name__, tables)
    )


def make_event(
    event_ts, event_type="page_view", user="u", session="s", event_id="e", landed=MONDAY
):
    return event_id, user, event_type, f"{event_ts:%Y-%m-%dT%H:%M:%SZ}", session, landed


def march_date(day):
    return date(2025, 3, day)


def make_sales_tables(*orders):
    """Build raw orders and order items from (order_id, customer_id, date, status, amount)."""
    return {
        "raw_orders": [(*order[:4], MONDAY) for order in orders],
        "raw_order_items": [(order[0], 100, 1, Decimal(order[4])) for order in orders],
    }


def make_customer(customer_id, signup_date=None, state=None, email=None):
    return customer_id, None, None, email, None, state, signup_date


def test_funnel_requires_ordered_steps_within_168_hours_inclusive(run):
    steps = {
        "in time": (MONDAY, MONDAY, MONDAY + WEEK),
        "buys late": (MONDAY, MONDAY + WEEK, MONDAY + WEEK + SECOND),
        "buys first": (MONDAY, MONDAY + DAY, MONDAY + DAY - SECOND),
        "signs up first": (MONDAY, MONDAY - SECOND, MONDAY),
    }
    event_types = ("page_view", "signup", "purchase")
    rows = [
        make_event(*step, user)
        for user, times in steps.items()
        for step in zip(times, event_types)
    ]
    assert_rows(
        run(events.signup_purchase_funnel, raw_events=rows), [(march_date(3), 4, 3, 1)]
    )


def test_retention_weeks_run_monday_through_sunday(run):
    rows = [
        make_event(MONDAY),
        make_event(MONDAY + WEEK - SECOND, user="v"),
        make_event(MONDAY + WEEK, user="v"),
    ]
    expected = [(march_date(3), 0, 2, 2, 1.0), (march_date(3), 1, 2, 1, 0.5)]
    assert_rows(run(events.weekly_retention, raw_events=rows), expected)


def test_active_user_windows_span_exactly_7_and_28_days(run):
    rows = [
        make_event(MONDAY + days * DAY, user=str(days)) for days in (0, 6, 7, 27, 28)
    ]
    expected = [(3, 1, 1), (9, 2, 2), (10, 2, 3), (30, 1, 4), (31, 2, 4)]
    result = run(events.rolling_active_users, raw_events=rows)
    assert_rows(
        result, [(march_date(day), 1, *user_counts) for day, *user_counts in expected]
    )


def test_session_summary_deduplicates_redeliveries_and_breaks_ties_by_type(run):
    end = MONDAY + DAY
    rows = [
        make_event(MONDAY, "search"),
        make_event(MONDAY, "search", landed=end),
        make_event(MONDAY, "login"),
    ]
    rows += [
        make_event(end, "Purchase", None),
        make_event(end, "error", "v"),
        make_event(end, None),
    ]
    expected = [("s", MONDAY, end, 5, 2, "login", "error", False)]
    assert_rows(run(events.session_summary, raw_events=rows), expected)


def test_drop_alert_requires_21_prior_events_and_count_below_half_daily_mean(run):
    counts = {"rare": (20, 0), "gone": (21, 0), "half": (28, 2), "under": (29, 2)}
    days = (MONDAY, MONDAY + WEEK)
    rows = [
        make_event(d, event_type)
        for event_type in counts
        for d, n in zip(days, counts[event_type])
        for _ in range(n)
    ]
    expected = [
        (march_date(10), "gone", 0, 21, 0.0),
        (march_date(10), "under", 2, 29, 14 / 29),
    ]
    assert_rows(run(events.event_count_drop_alerts, raw_events=rows), expected)


def test_incident_requires_three_consecutive_windows_above_two_percent_errors(run):
    rows, window = [], timedelta(minutes=5)
    for index, event_count in enumerate([49, 49, 50, 49, 49, 49]):
        start = MONDAY + index * window
        rows += [make_event(start, "error")] + [make_event(start + window - SECOND)] * (
            event_count - 1
        )
    expected = [(MONDAY + 3 * window, MONDAY + 6 * window, 147, 3, 3 / 147)]
    assert_rows(run(events.error_rate_incidents, raw_events=rows), expected)


def test_90_percent_of_unique_user_estimates_are_within_10_percent_or_one_user(run):
    sizes = range(1, 601, 4)
    rows = [
        make_event(MONDAY, str(size), f"{size}-{user}")
        for size in sizes
        for user in range(size)
    ]
    result = run(events.daily_metrics_approx, raw_events=rows)
    errors = [
        (abs(estimate - size), size)
        for *_, size, estimate in collect_sorted_rows(result)
    ]
    assert all(error <= max(size / 4, 3) for error, size in errors)
    assert sum(error <= max(size / 10, 1) for error, size in errors) >= 0.9 * len(sizes)


def test_redeliveries_are_classified_as_duplicates_or_conflicts(run):
    next_day = MONDAY + DAY
    rows = [make_event(MONDAY), make_event(MONDAY), make_event(MONDAY, event_id=None)]
    rows += [
        make_event(MONDAY, landed=next_day),
        make_event(MONDAY, "login", landed=next_day),
    ]
    expected = [(march_date(3), 1, 1, 0, 1), (march_date(4), 0, 1, 1, 0)]
    assert_rows(run(events.event_redeliveries_daily, raw_events=rows), expected)


LOG_LINE_TEMPLATE = '{"timestamp":"2025-03-03T00:00:00Z","user_id":%s}'
JSON_INJECTION_PAYLOADS = ['],"x":[1', '],"closed":true} junk', ',{"seal":""}', "]}"]
LOG_LINES = [
    LOG_LINE_TEMPLATE % "12345678.0",
    LOG_LINE_TEMPLATE % "\n-0.12345678901234567890E+2 ",
    LOG_LINE_TEMPLATE % '":1.50,", "new":{"user_id":1.5}',
    LOG_LINE_TEMPLATE % "01.5",
    *(LOG_LINE_TEMPLATE % 1 + payload for payload in JSON_INJECTION_PAYLOADS),
]
USERS = ["12345678.0", "-0.12345678901234567890E+2", ":1.50,"]


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (events.event_log_landing, "line_id user_id", list(enumerate(USERS))),
        (
            events.event_log_quarantine,
            "line_id reason",
            [(n, "malformed") for n in range(3, 8)],
        ),
        (
            events.daily_event_metrics_job,
            "event_date event_count",
            [(march_date(3), 3), (None, 5)],
        ),
        (events.events_to_summary_job, "total_events", [(8,)]),
        (streaming.stream_log_ingest, "lines malformed accepted", [(8, 5, 3)]),
        (
            events.event_log_field_census,
            "field declared lines",
            [("timestamp", True, 3), ("user_id", True, 3), ("new", False, 1)],
        ),
    ],
)
def test_parsing_requires_valid_json_objects_and_preserves_digits(
    run, query, columns, expected
):
    lines = [
        (line_id, "a.jsonl", MONDAY, line) for line_id, line in enumerate(LOG_LINES)
    ]
    assert_rows(run(query, event_lines=lines).select(columns.split()), expected)


def test_count_with_wrong_type_is_nulled_without_affecting_other_fields(run):
    lines = ['{"event_count":{"k":1,"k":2},"unique_users":3}', '{"event_count":2}']
    lines += ['{"event_count":1}' + payload for payload in JSON_INJECTION_PAYLOADS]
    rows = [(line_id, "shop", line) for line_id, line in enumerate(lines)]
    listing = run(events.metrics_listing, metric_lines=rows)
    assert_rows(listing.select("event_count", "unique_users"), [(None, 3), (2, None)])
    assert_rows(
        run(events.metrics_summary_job, metric_lines=rows).select("total_events"),
        [(2,)],
    )


def test_trailing_revenue_spans_seven_calendar_days(run):
    tables = make_sales_tables(
        (1, 10, "2025-03-01", "NEW", 1),
        (2, None, "2025-03-07", "CANCELLED", 10),
        (3, 10, "2025-03-08", "cancelled", 100),
        (4, 10, "soon", "NEW", 1000),
    )
    expected = [
        (1, 1, 0, 1, 1, 1, 1),
        (7, 1, 1, 0, 10, 11, 11),
        (8, 1, 0, 1, 100, 110, 111),
    ]
    assert_rows(
        run(retail.sales_daily_trend, **tables),
        [(march_date(d), *r) for d, *r in expected],
    )


def test_sales_cube_counts_each_order_once_per_grouping_set(run):
    result = run(
        retail.sales_dashboard_cube,
        raw_orders=[(1, 10, "2025-03-31", "NEW", MONDAY)],
        raw_order_items=[(1, 100, 2, Decimal(1)), (1, 200, 1, Decimal(5))],
        raw_customers=[make_customer(10, state="WA"), make_customer(10, state="OR")],
        raw_products=[(100, "", "home"), (100, "", "Home")],
    )
    category_totals = [(0, "Home", 1, 2, 2), (0, None, 1, 1, 5), (1, None, 1, 3, 7)]
    month_state_keys = [
        (0, march_date(1), "OR"),
        (2, march_date(1), None),
        (4, None, "OR"),
        (6, None, None),
    ]
    assert_rows(
        result,
        [
            (a + b, *key, *totals)
            for a, *key in month_state_keys
            for b, *totals in category_totals
        ],
    )


def test_tied_values_get_equal_rfm_scores(run):
    spend_by_customer = {1: 5, 2: 5, 3: 7, 4: 9, 5: -1}
    tables = make_sales_tables(
        *(
            (n, n, f"2025-03-0{n}", "NEW", amount)
            for n, amount in spend_by_customer.items()
        )
    )
    scores = run(retail.customer_value_scores, **tables)
    assert_rows(
        scores.select("customer_id", "recency_score", "frequency_score", "spend_score"),
        [(1, 1, 1, 2), (2, 2, 1, 2), (3, 3, 1, 4), (4, 4, 1, 5), (5, 5, 1, 1)],
    )


def test_cohorts_count_calendar_months_from_earliest_signup(run):
    tables = make_sales_tables(
        (1, 1, "2025-02-01", "NEW", 3), (2, 1, "2024-12-31", "NEW", 4)
    )
    customers = [
        make_customer(1, "2025-01-31"),
        make_customer(1, "2025-02-01"),
        make_customer(2, "2025-01-01"),
    ]
    expected = [(date(2025, 1, 1), 1, 2, 1, 1, 3), (date(2025, 1, 1), -1, 2, 1, 1, 4)]
    assert_rows(
        run(retail.signup_cohort_revenue, raw_customers=customers, **tables), expected
    )


# Order 9 has no items, so the high-water mark after the first load is 2 March, not its 2030 date.
LOADS = {
    "order_loads": [
        (1, 1, 10, "2025-03-01", "NEW", MONDAY - DAY, MONDAY),
        (2, 2, 11, "2025-03-02", "NEW", MONDAY - DAY, MONDAY),
        (3, 9, 10, "2030-01-01", "NEW", None, MONDAY),
        (4, 1, 10, "2025-03-01", "SHIPPED", MONDAY, MONDAY + 2 * DAY),
        (5, 2, 11, "2025-03-02", "SHIPPED", MONDAY, MONDAY + 2 * DAY),
        (6, 3, 10, "2025-02-27", "LATE", MONDAY, MONDAY + 2 * DAY),
        (7, 4, 10, "2025-03-04", "NEW", MONDAY, MONDAY + 2 * DAY),
    ],
    "raw_order_items": [
        (order_id, 100, 1, Decimal(3 - order_id)) for order_id in (1, 2, 3, 4)
    ],
}


def test_drift_audit_and_lookback_coverage_agree_on_missed_updates(run):
    drift = run(retail.fct_orders_drift_audit, **LOADS)
    assert_rows(drift.select("order_id", "problem"), [(1, "stale"), (3, "missing")])
    coverage = run(retail.order_lookback_coverage, **LOADS)
    assert_rows(coverage, [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)])


def test_run_log_records_warehouse_state_after_each_run(run):
    extracts = [
        (*make_customer(customer_id), MONDAY + 2 * DAY) for customer_id in (10, 12, 12)
    ]
    assert_rows(
        run(retail.retail_scheduled_run_job, customer_extracts=extracts, **LOADS),
        [
            (MONDAY, "pass", 2, 2, 0, 3, 0, 1, 2),
            (MONDAY + 2 * DAY, "warn", 3, 1, 1, 2, 1, 3, 1),
        ],
    )
