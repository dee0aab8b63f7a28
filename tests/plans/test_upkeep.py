"""Tests for table maintenance jobs: compaction, mart registration and scheduled runs."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from retailmart.functions.times import distinct_times, utc
from retailmart.plans.events import queries as events
from retailmart.plans.events import sql as events_sql
from retailmart.plans.events.maintenance import EventArchive
from retailmart.plans.retail import build, schedule
from retailmart.plans.retail import sql as retail_sql
from retailmart.plans.retail.schedule import Warehouse
from retailmart.sources.raw import Catalog, read_raw
from retailmart.sources.tables import Table
from tests.support import (
    assert_rows,
    connect_duckdb,
    get_physical_plan,
    get_pushed_filters,
    create_raw_df,
    collect_sorted_rows,
    stopping_before_commit,
    write_raw_tables,
)

FIRST = datetime(2025, 3, 10)
SECOND = datetime(2025, 4, 10)


def list_table_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*")) | set(Path(folder).rglob("0*.json"))


def deliveries(spark, *days):
    timestamps = ["2025-03-01T10:00:00Z", "soon"]
    rows = [
        ("e", "u", "login", ts, "s", datetime(2025, 3, d))
        for d in days
        for ts in timestamps
    ]
    return create_raw_df(spark, "raw_events", rows)


def test_compaction_writes_one_file_per_day_and_preserves_events(spark, folder):
    expected = connect_duckdb(folder).sql(f"""WITH {events_sql.TIMED_EVENTS}
        SELECT event_date, count(*), count(DISTINCT event_id),
            count(DISTINCT epoch_us(landed_at) // 86400000000),
            make_timestamp(max(epoch_us(landed_at))), true, 1
        FROM timed GROUP BY 1""")
    report = events.event_table_compaction_job(spark, folder)
    actual = report.withColumn("files_before", report.files_before >= report.deliveries)
    assert_rows(actual, expected.fetchall())


def test_compaction_recovers_from_failure_and_deletes_only_current_run_files(
    spark, tmp_path
):
    EventArchive(spark, str(tmp_path)).deliver(deliveries(spark, 1, 2))
    existing_files = list_table_files(tmp_path)
    archive = EventArchive(spark, str(tmp_path))
    archive.deliver(deliveries(spark, 3))
    new_files = list_table_files(tmp_path) - existing_files
    rows = collect_sorted_rows(archive.table.read())
    with stopping_before_commit():
        archive.compact(remove_superseded=True)
    assert_rows(EventArchive(spark, str(tmp_path)).table.read(), rows)

    assert_rows(archive.compact().select("files_before", "files_after"), [(3, 1)] * 2)
    assert new_files < list_table_files(tmp_path)
    compacted_files = archive.table.read().inputFiles()
    archive.compact(remove_superseded=True)
    assert archive.table.read().inputFiles() == compacted_files
    assert existing_files < list_table_files(
        tmp_path
    ) and not new_files & list_table_files(tmp_path)
    assert len(archive.table.superseded_folders()) == 2

    reopened = EventArchive(spark, str(tmp_path))
    assert_rows(reopened.table.read(), rows)
    reopened.deliver(deliveries(spark, 4))
    assert reopened.table.read().count() == 8


def test_new_session_registers_all_models_without_writing(spark, odd_folder, tmp_path):
    for name in build.RAW_TABLES:
        read_raw(spark, odd_folder, name).createOrReplaceGlobalTempView(name)
    with pytest.raises(Exception, match="raw_customers"):
        build.build_retail(spark.newSession(), Catalog(), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        build.register_models(spark, str(tmp_path))

    models = build.build_retail(spark, Catalog("global_temp"), str(tmp_path))
    files_before = list_table_files(tmp_path)
    new_session = spark.newSession()
    assert len(build.register_models(new_session, str(tmp_path))) == 10
    for name, model in models.items():
        assert_rows(new_session.table(name), collect_sorted_rows(model))
    assert list_table_files(tmp_path) == files_before


def test_retry_after_failed_log_commit_produces_same_run_log(
    spark, odd_folder, tmp_path
):
    names = ("order_loads", "raw_order_items", "customer_extracts")
    sources = [read_raw(spark, odd_folder, name) for name in names]
    expected = sorted(
        connect_duckdb(odd_folder).sql(retail_sql.RETAIL_SCHEDULED_RUN_JOB).fetchall()
    )[:2]
    first_run_at, second_run_at = (row[0] for row in expected)
    Warehouse(spark, str(tmp_path)).run(*sources, first_run_at)
    with stopping_before_commit("run_log"):
        Warehouse(spark, str(tmp_path)).run(*sources, second_run_at)
    for run_at in (second_run_at, second_run_at, first_run_at):
        Warehouse(spark, str(tmp_path)).run(*sources, run_at)
    assert_rows(Warehouse(spark, str(tmp_path)).read_log(), expected)


@pytest.fixture
def two_deliveries(spark, tmp_path):
    """Two loads with null and duplicate IDs. Order 2 changes month; order 3 is unchanged."""
    tables = {
        "order_loads": [
            (1, 1, 10, "2025-01-05", "NEW", None, FIRST),
            (2, 2, 10, "2025-03-05", "NEW", FIRST, FIRST),
            (3, 3, None, "2025-03-05", None, None, FIRST),
            (4, 4, 10, None, "NEW", None, FIRST),
            (5, 2, 10, "2025-04-05", "NEW", FIRST, SECOND),
            (6, 5, 99, "2025-04-06", "NEW", None, SECOND),
            (7, None, 10, "2025-04-06", "NEW", None, SECOND),
        ],
        "raw_order_items": [
            (order_id, 100, 1, Decimal(1)) for order_id in (1, 2, 3, 4, 5, 5, None)
        ],
        "customer_extracts": [
            (customer_id, None, None, None, city, None, None, extracted_at)
            for extracted_at, city in ((FIRST, "Leeds"), (SECOND, "York"))
            for customer_id in (10, 11, 11, None)
        ],
    }
    folder = write_raw_tables(tmp_path / "raw", tables)
    return [read_raw(spark, folder, name) for name in tables]


def test_scheduled_run_skips_applied_extracts_and_unchanged_partitions(
    spark, two_deliveries, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    extract_times = []
    warehouse.run(*two_deliveries, FIRST)
    previous_fact = Table(spark, f"{tmp_path}/fct_orders")

    def record_distinct_times(df, column):
        extract_times.extend(distinct_times(df, column))
        return extract_times

    monkeypatch.setattr(schedule, "distinct_times", record_distinct_times)
    warehouse.run(*two_deliveries, SECOND)
    expected = [
        (FIRST, "pass", 4, 4, 0, 4, 1, 2, 0),
        (SECOND, "error", 5, 1, 1, 6, 2, 3, 1),
    ]
    assert_rows(warehouse.read_log(), expected)
    scanned_files = warehouse._changes(previous_fact, SECOND).inputFiles()
    partitions = {Path(file).parent.name for file in scanned_files}
    assert partitions == {"order_month=2025-03-01", "order_month=2025-04-01"}
    assert extract_times == [utc(SECOND)]


def test_extract_stays_pending_until_committed_to_all_tables(
    spark, two_deliveries, tmp_path
):
    extracts = two_deliveries[-1]
    Warehouse(spark, str(tmp_path))._apply_extracts(extracts, FIRST)
    for table in ("quarantine", "dim_customers"):
        with stopping_before_commit(table):
            Warehouse(spark, str(tmp_path))._apply_extracts(extracts, SECOND)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse._apply_extracts(extracts, SECOND)
    assert_rows(warehouse.history.read().select("city"), [("Leeds",), ("York",)])
    assert_rows(
        warehouse.history.read_quarantine().select("city"), [("Leeds",), ("York",)] * 3
    )
    assert_rows(warehouse.customers.read().select("city"), [("York",)] * 4)


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(hours=-1), "pass"),
        (timedelta(hours=48, microseconds=999_999), "warn"),
        (timedelta(hours=48, seconds=1), "error"),
    ],
)
def test_freshness_check_skips_only_updates_older_than_error_threshold(
    spark, tmp_path, age, status
):
    loads = [
        (n, 1, 10, None, None, updated_at, FIRST)
        for n, updated_at in enumerate([None, SECOND - age])
    ]
    folder = write_raw_tables(tmp_path, {"order_loads": loads})
    freshness = schedule._check_freshness(
        read_raw(spark, folder, "order_loads"), SECOND
    )
    (pushed_filters,) = get_pushed_filters([get_physical_plan(freshness)], "updated_at")
    assert "GreaterThan(updated_at," in pushed_filters
    assert_rows(freshness, [(status,)])
