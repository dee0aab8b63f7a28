"""Test plan properties that drive cost at scale: shuffles, broadcasts, pruning and pushdown."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from retailmart.operators import checks
from retailmart.plans.events import metrics
from retailmart.plans.events import queries as events
from retailmart.plans.retail import queries as retail
from retailmart.plans.retail.order_fact import OrderFact
from retailmart.sources.raw import read_raw
from retailmart.sources.tables import Table
from retailmart.streaming.ingest import EventDedupStream
from retailmart.streaming.retail import OrderUpsertStream
from tests.support import (
    assert_rows,
    configured,
    get_physical_plan,
    get_pushed_filters,
    create_raw_df,
    watching_writes,
    write_raw_tables,
)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (retail.stg_orders, 0),
        (events.daily_metrics_approx, 1),
        (events.heavy_users, 1),
        (events.session_summary, 1),
        (events.daily_metrics_exact, 2),
        (retail.int_order_enriched, 2),
        (retail.fct_orders_deduplicated, 2),
        (retail.customer_current_versions, 2),
    ],
)
def test_shuffle_count_is_bounded_with_auto_broadcast_disabled(
    spark, sample_folder, query, most
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffles(get_physical_plan(query(spark, sample_folder))) <= most


@pytest.mark.parametrize(
    "query",
    [
        retail.check_orphan_orders,
        retail.orders_at_customer_version,
        retail.sales_dashboard_cube,
        retail.signup_cohort_revenue,
        retail.top_products_per_category,
    ],
)
def test_broadcast_is_not_forced_on_growing_tables(spark, sample_folder, query):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(query(spark, sample_folder))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (events.daily_metrics_approx, {"user_id", "event_type", "timestamp"}),
        (events.rolling_active_users, {"user_id", "timestamp"}),
        (retail.order_source_freshness, {"updated_at"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_folder, query, columns):
    assert (
        get_scanned_columns(get_physical_plan(query(spark, sample_folder))) == columns
    )


def test_check_report_counts_all_failures_in_one_shuffle(spark):
    failures = {"orders.id": 3, "orders.amount": 0, "customers.id": 1}
    report = checks.build_check_report(
        {name: spark.range(n) for name, n in failures.items()}
    )
    assert count_shuffles(get_physical_plan(report)) == 1
    assert_rows(
        report, [(name, n, "fail" if n else "pass") for name, n in failures.items()]
    )


def test_rerun_day_pushes_down_timestamp_filter(
    spark, sample_folder, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table,
        "replace_partitions",
        lambda *args: plans.append(get_physical_plan(args[-1])),
    )
    monkeypatch.setattr(Table, "read", lambda table: None)
    metrics.rerun_day(
        read_raw(spark, sample_folder, "raw_events"), str(tmp_path), date(2025, 4, 1)
    )
    assert "GreaterThanOrEqual(timestamp,2025-03-31)" in plans[0]


@pytest.fixture
def order_sources(spark, tmp_path):
    tables = {
        "raw_orders": [
            (day, 10, f"2025-03-0{day}", "NEW", None) for day in range(1, 10)
        ],
        "raw_order_items": [(day, 100, 1, Decimal(1)) for day in range(1, 10)],
    }
    return [
        read_raw(spark, write_raw_tables(tmp_path / name, tables), name)
        for name in tables
    ]


def test_incremental_build_pushes_down_id_range_to_both_scans(
    spark, order_sources, tmp_path
):
    fact = OrderFact(spark, f"{tmp_path}/fact")
    plans = []
    fact.update(*order_sources)
    with watching_writes(plans.append):
        fact.update(*order_sources, lookback_days=2)
    for column in ("status", "price"):
        (pushed_filters,) = get_pushed_filters(plans[:1], column)
        assert (
            "GreaterThanOrEqual(order_id,7), LessThanOrEqual(order_id,9)"
            in pushed_filters
        )


def test_upsert_batch_pushes_down_id_range_to_order_items_scan(
    spark, order_sources, tmp_path
):
    job = OrderUpsertStream(spark, f"{tmp_path}/job", order_sources[1])
    plans = []
    with watching_writes(plans.append):
        job.merge(
            create_raw_df(
                spark, "order_loads", [(1, 4, 10, "2025-03-04", "NEW", None, None)]
            ),
            0,
        )
    (pushed_filters,) = get_pushed_filters(plans, "price")
    assert (
        "GreaterThanOrEqual(order_id,4),LessThanOrEqual(order_id,4)" in pushed_filters
    )


def test_deduplication_reads_only_partitions_with_matching_ids(
    spark, tmp_path, monkeypatch
):
    def make_batch(*deliveries):
        rows = [
            (event_id, *[None] * 4, datetime(1970, 1, 1 + day))
            for event_id, day in deliveries
        ]
        return create_raw_df(spark, "raw_events", rows)

    job = EventDedupStream(spark, str(tmp_path))
    partitions_read = set()
    original_read = Table.read
    job.merge(make_batch(("a", 1), ("b", 2), ("c", 3)), 0)

    def spy_read(table, partitions=None):
        if table.partition_by:
            partitions_read.update(
                table.partitions() if partitions is None else partitions
            )
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    job.merge(make_batch(("b", 4), ("0", 4), ("z", 4)), 1)
    assert partitions_read == {2}
