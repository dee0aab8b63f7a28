"""Tests for the retail build and incremental loads of the order fact and customer history.

All customers and email addresses are synthetic.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailmart.functions.times import instant
from retailmart.operators.merge import DuplicateKeyError
from retailmart.plans.retail import build, models, order_changes, quality, queries, sql
from retailmart.plans.retail.customer_history import CUSTOMER_RULES, CustomerHistory
from retailmart.plans.retail.order_fact import INITIAL_WATERMARK, OrderFact
from retailmart.sources.raw import read_raw
from tests.support import (
    assert_rows,
    assert_matches_duckdb,
    connect_duckdb,
    create_raw_df,
    collect_sorted_rows,
    stopping_before_commit,
    write_raw_tables,
)

FIRST = datetime(2025, 2, 3)
SECOND = datetime(2025, 2, 10)
OPEN = datetime(9999, 12, 31)
ORDER_LINES = [(order_id, 100, 2, Decimal("1.25")) for order_id in range(1, 7)]
FIRST_ORDERS = [
    (1, 10, "2025-01-30", "NEW", FIRST),
    (2, 10, "2025-02-02", "NEW", FIRST),
    (3, 10, "bad", "NEW", FIRST),
    (4, 10, "2025-01-05", "NEW", FIRST),
]
SECOND_ORDERS = [
    (1, 10, "2025-01-30", "SHIPPED", SECOND),
    (2, 10, "2025-02-02", "SHIPPED", SECOND),
    (3, 10, "bad", "SHIPPED", SECOND),
    (4, 10, "2025-02-05", "REDATED", SECOND),
    (5, 10, "2025-02-01", "LATE", SECOND),
    (6, 10, "2025-02-09", "NEW", SECOND),
    (7, 10, "2025-02-09", "WITHOUT LINES", SECOND),
]
AFTER_FIRST = {1: "NEW", 2: "NEW", 3: "NEW", 4: "NEW"}
AFTER_MERGE = AFTER_FIRST | {2: "SHIPPED", 4: "REDATED", 6: "NEW"}
AFTER_LOOKBACK = AFTER_MERGE | {1: "SHIPPED", 5: "LATE"}
AFTER_REFRESH = AFTER_LOOKBACK | {3: "SHIPPED"}


def assert_statuses(fact_df, expected):
    assert_rows(fact_df.select("order_id", "status"), expected.items())


def make_customer(customer_id, email="a@shop.test", name="Ann"):
    return customer_id, name, "Li", email, "Oslo", None, "2024-01-01"


def test_build_registers_all_models_and_reports_metrics(spark, folder):
    model_metrics = collect_sorted_rows(queries.retail_build_job(spark, folder))
    statements = vars(sql) | {"FCT_ORDERS": sql.FCT_ORDERS_FULL_BUILD}
    assert len(model_metrics) == 10
    for model, *metrics in model_metrics:
        expected = connect_duckdb(folder).sql(statements[model.upper()])
        assert_matches_duckdb(spark.table(model), expected)
        rows, has_amount = expected.fetchall(), "order_amount" in expected.columns
        keys = [row[0] for row in rows]
        amounts = [row[4] for row in rows if has_amount and row[4] is not None]
        total = sum(amounts) if amounts else None
        assert metrics == [len(keys), len({*keys} - {None}), keys.count(None), total]
    view = spark.table("customers_with_email_view")
    assert_matches_duckdb(view, connect_duckdb(folder).sql(sql.CUSTOMERS_WITH_EMAIL))


def test_build_fails_on_missing_column_before_writing(spark, tmp_path):
    source = write_raw_tables(tmp_path / "raw", {})
    path = f"{source}/raw_order_items.parquet"
    pq.write_table(pq.read_table(path).drop_columns("price"), path)
    with pytest.raises(ValueError, match="raw_order_items .* price"):
        build.build_retail(spark, source, f"{tmp_path}/marts")
    assert not (tmp_path / "marts").exists()


def test_incremental_build_recovers_from_failure_and_rejects_duplicate_orders(
    spark, tmp_path
):
    def run_build(name, orders):
        source = write_raw_tables(
            tmp_path / name, {"raw_orders": orders, "raw_order_items": ORDER_LINES}
        )
        return build.build_retail(spark, source, f"{tmp_path}/marts", incremental=True)

    run_build("first", FIRST_ORDERS)
    with stopping_before_commit("fct_orders"):
        run_build("stopped", SECOND_ORDERS)
    with pytest.raises(DuplicateKeyError):
        run_build("repeated", FIRST_ORDERS + SECOND_ORDERS)
    assert_statuses(build.read_marts(spark, f"{tmp_path}/marts")[1], AFTER_FIRST)
    assert_statuses(run_build("second", SECOND_ORDERS)["fct_orders"], AFTER_MERGE)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, AFTER_MERGE),
        ({"lookback_days": 3}, AFTER_LOOKBACK),
        ({"full_refresh": True}, AFTER_REFRESH),
    ],
)
def test_load_upserts_orders_from_watermark(spark, tmp_path, options, expected):
    changes = [
        (n, *order, order[-1]) for n, order in enumerate(FIRST_ORDERS + SECOND_ORDERS)
    ]
    sources = create_raw_df(spark, "order_loads", changes), create_raw_df(
        spark, "raw_order_items", ORDER_LINES
    )

    def open_fact():
        return OrderFact(spark, str(tmp_path))

    assert open_fact().mark() == INITIAL_WATERMARK
    open_fact().apply_load(*sources, FIRST)
    assert open_fact().mark() == date(2025, 2, 2)
    with stopping_before_commit():
        open_fact().apply_load(*sources, SECOND, **options)
    assert_statuses(open_fact().read(), AFTER_FIRST)
    for _ in range(2):
        open_fact().apply_load(*sources, SECOND, **options)
        assert_statuses(open_fact().read(), expected)


def test_full_refresh_as_of_earlier_load_allows_reapplying_later_load(spark, tmp_path):
    changes = [
        (n, *order, order[-1]) for n, order in enumerate(FIRST_ORDERS + SECOND_ORDERS)
    ]
    sources = create_raw_df(spark, "order_loads", changes), create_raw_df(
        spark, "raw_order_items", ORDER_LINES
    )
    for loaded_at, refresh in [
        (FIRST, False),
        (SECOND, False),
        (FIRST, True),
        (SECOND, False),
    ]:
        fact = OrderFact(spark, str(tmp_path))
        fact.apply_load(*sources, loaded_at, full_refresh=refresh)
        assert_statuses(fact.read(), AFTER_FIRST if loaded_at == FIRST else AFTER_MERGE)


def test_incremental_load_handles_sparse_order_ids(spark, tmp_path):
    def create_sparse_id_df(table, rows):
        return create_raw_df(spark, table, rows).withColumn(
            "order_id", F.col("order_id") * 10**9
        )

    changes = [
        (n, *order, order[-1]) for n, order in enumerate(FIRST_ORDERS + SECOND_ORDERS)
    ]
    sources = create_sparse_id_df("order_loads", changes), create_sparse_id_df(
        "raw_order_items", ORDER_LINES
    )
    fact = OrderFact(spark, str(tmp_path))
    for loaded_at in (FIRST, SECOND):
        fact.apply_load(*sources, loaded_at)
    assert_statuses(
        fact.read(),
        {order_id * 10**9: status for order_id, status in AFTER_MERGE.items()},
    )


def test_customer_history_load_is_atomic_and_idempotent(spark, tmp_path):
    def open_history():
        return CustomerHistory(spark, str(tmp_path))

    def read_versions():
        return (
            open_history()
            .read()
            .select("customer_id", "first_name", "email", "valid_to")
        )

    first_extract = [
        make_customer(1),
        make_customer(2, email=None),
        make_customer(3),
        make_customer(4),
    ]
    quarantined = [
        make_customer(4, "b@shop.test"),
        make_customer(4, "b@shop.test"),
        make_customer(None),
    ]
    second_extract = [
        make_customer(1, name="Anna"),
        make_customer(2),
        make_customer(5),
        *quarantined,
    ]
    open_history().apply_extract(
        create_raw_df(spark, "raw_customers", first_extract), FIRST
    )
    with stopping_before_commit("history"):
        open_history().apply_extract(
            create_raw_df(spark, "raw_customers", second_extract), SECOND
        )
    assert_rows(
        read_versions(), [(row[0], "Ann", row[3], OPEN) for row in first_extract]
    )

    for _ in range(2):
        open_history().apply_extract(
            create_raw_df(spark, "raw_customers", second_extract), SECOND
        )
    current_versions = [
        (customer_id, "Ann", "a@shop.test", OPEN) for customer_id in range(1, 6)
    ]
    assert_rows(read_versions(), [*current_versions, (2, "Ann", None, SECOND)])
    assert_rows(
        open_history().read_quarantine(), [(*row, SECOND) for row in quarantined]
    )


def test_extracts_extend_backfilled_history_with_deletes(spark, odd_folder, tmp_path):
    history = CustomerHistory(
        spark, str(tmp_path), replace(CUSTOMER_RULES, close_missing=True)
    )
    extracts = read_raw(spark, odd_folder, "customer_extracts")
    extracted_at = F.col("extracted_at")
    timestamps = [
        ts for (ts,) in collect_sorted_rows(extracts.select(extracted_at).distinct())
    ]
    history.backfill(extracts.filter(extracted_at <= instant(timestamps[1])))
    for ts in timestamps:
        history.apply_extract(extracts.filter(extracted_at == instant(ts)), ts)
    expected = connect_duckdb(odd_folder).sql(sql.CUSTOMER_HISTORY_WITH_DELETES)
    assert_matches_duckdb(history.read().select(*expected.columns), expected)


@pytest.mark.parametrize(("buyer", "passed"), [(10, True), (11, False)])
def test_quality_report_returns_overall_status(spark, tmp_path, buyer, passed):
    tables = {"raw_customers": [make_customer(buyer)], "raw_orders": FIRST_ORDERS}
    source = write_raw_tables(tmp_path, tables | {"raw_order_items": ORDER_LINES})
    build.build_retail(spark, source, f"{tmp_path}/marts")
    assert (
        quality.check_marts(*build.read_marts(spark, f"{tmp_path}/marts")).passed
        == passed
    )


def test_freshness_status_changes_only_above_threshold(spark):
    status_by_age = {
        -1: "pass",
        86_400: "pass",
        86_401: "warn",
        172_800: "warn",
        172_801: "error",
    }
    check_times = [FIRST + timedelta(seconds=age) for age in status_by_age]
    result = quality.check_order_freshness(
        create_raw_df(spark, "raw_orders", FIRST_ORDERS), *check_times
    )
    assert_rows(result.select("age_seconds", "status"), status_by_age.items())


def test_skew_handling_preserves_order_amounts(spark, odd_folder):
    staged = queries.stg_orders(spark, odd_folder), queries.stg_order_items(
        spark, odd_folder
    )
    result = models.enrich_orders(*staged, hot_rows=3)
    assert_matches_duckdb(
        result, connect_duckdb(odd_folder).sql(sql.INT_ORDER_ENRICHED)
    )


def test_skew_handling_preserves_status_durations(spark, odd_folder):
    result = order_changes.compute_status_durations(
        read_raw(spark, odd_folder, "order_loads"), hot_rows=3
    )
    assert_matches_duckdb(
        result, connect_duckdb(odd_folder).sql(sql.ORDER_STATUS_DURATIONS)
    )
