"""Tests that streaming results are independent of batching, arrival order and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailmart.plans.events import queries as events
from retailmart.plans.events import sql as events_sql
from retailmart.plans.retail import sql as retail_sql
from retailmart.plans.retail.customer_history import CUSTOMER_RULES
from retailmart.sources.event_logs import stream_log_lines
from retailmart.sources.raw import read_raw, stream_raw
from retailmart.streaming import sql
from retailmart.streaming.ingest import EventDedupStream, LogIngestStream
from retailmart.streaming.metrics import ClosedDaysStream, DailyMetricsStream
from retailmart.streaming.retail import CustomerHistoryStream, OrderUpsertStream
from retailmart.streaming.search import SearchAnswersStream
from retailmart.streaming.sessions import PurchaseAttributionStream, UserSessionsStream
from tests.support import (
    assert_rows,
    assert_matches_duckdb,
    connect_duckdb,
    collect_sorted_rows,
    stopping_before_commit,
)


@pytest.fixture
def stated(odd_folder):
    return connect_duckdb(odd_folder).sql


@pytest.fixture
def run_roughly(spark, odd_folder, tmp_path):
    """Return a runner that streams the edge-case dataset through a job in three micro-batches.

    Rows arrive in random order by default. The second batch fails before committing to the
    given table and is retried on restart.
    """

    def run(job_class, failing_table, arrival_order=None):
        rows = pq.read_table(f"{odd_folder}/{job_class.source_table}.parquet")
        indices = (
            arrival_order(len(rows))
            if arrival_order
            else Random(0).sample(range(len(rows)), len(rows))
        )
        source_dir = Path(tmp_path, f"{job_class.source_table}.parquet")
        source_dir.mkdir()

        def write_batch(batch_id):
            batch_indices = indices[
                len(indices) * batch_id // 3 : len(indices) * (batch_id + 1) // 3
            ]
            pq.write_table(rows.take(batch_indices), source_dir / f"{batch_id}.parquet")

        job = job_class.for_raw_tables(spark, odd_folder, f"{tmp_path}/job")
        stream = stream_raw(
            spark, str(tmp_path), job_class.source_table, files_per_batch=1
        )
        write_batch(0)
        job.catch_up(stream)
        write_batch(1)
        with stopping_before_commit(failing_table):
            job.catch_up(stream)
        write_batch(2)
        return job.catch_up(stream).catch_up(stream)

    return run


def test_daily_metrics(spark, odd_folder, run_roughly):
    job = run_roughly(DailyMetricsStream, "metrics")
    assert_rows(
        job.read(), collect_sorted_rows(events.daily_metrics_approx(spark, odd_folder))
    )


def test_closed_days(run_roughly, stated):
    job = run_roughly(ClosedDaysStream, "late_events")
    assert_matches_duckdb(job.read(), stated(sql.STREAM_CLOSED_DAYS))
    assert (
        job.read_late().count() == job.read().agg(F.sum("late_events")).first()[0] > 0
    )


def test_log_ingest(run_roughly, stated):
    job = run_roughly(LogIngestStream, "quarantine")
    assert_matches_duckdb(job.read(), stated(sql.STREAM_LOG_INGEST))
    assert_matches_duckdb(
        job.read_quarantine(), stated(events_sql.EVENT_LOG_QUARANTINE)
    )
    timestamped_events_sql = (
        f"FROM ({events_sql.EVENT_LOG_LANDING}) WHERE event_ts IS NOT NULL"
    )
    assert_matches_duckdb(job.read_events(), stated(timestamped_events_sql))


def test_log_ingest_streams_text_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    # The malformed line is synthetic test data.
    (tmp_path / "logs/a.jsonl").write_text(
        '{"timestamp": "2025-01-01T00:00:00Z"}\n\n{}\n{"cut\n'
    )
    job = LogIngestStream(spark, f"{tmp_path}/job")
    job.catch_up(stream_log_lines(spark, f"{tmp_path}/logs"))
    assert_rows(job.read(), [("a.jsonl", 4, 1, 1, 1, 1)])


def test_event_dedup(spark, odd_folder, run_roughly, stated):
    job = run_roughly(EventDedupStream, "without_id")
    assert_matches_duckdb(job.read(), stated(sql.STREAM_EVENT_DEDUP))
    null_id_events = read_raw(spark, odd_folder, "raw_events").filter(
        "event_id IS NULL"
    )
    assert_rows(job.read_without_id(), collect_sorted_rows(null_id_events))


def test_user_sessions(run_roughly, stated):
    job = run_roughly(UserSessionsStream, "sessions")
    assert_matches_duckdb(job.read(), stated(sql.STREAM_USER_SESSIONS))


def test_purchase_attribution(run_roughly, stated):
    job = run_roughly(PurchaseAttributionStream, "purchases")
    assert_matches_duckdb(job.read(), stated(sql.STREAM_PURCHASE_ATTRIBUTION))


def test_order_upsert(run_roughly, stated):
    job = run_roughly(OrderUpsertStream, "fct_orders")
    assert_matches_duckdb(job.read(), stated(sql.STREAM_ORDER_UPSERT))


@pytest.mark.parametrize(
    "arrival", [None, lambda n: [*range(n)]], ids=["shuffled", "in order"]
)
def test_customer_history(spark, odd_folder, run_roughly, stated, arrival):
    job = run_roughly(CustomerHistoryStream, "history", arrival)
    assert_matches_duckdb(
        job.read().drop("end_reason"), stated(retail_sql.CUSTOMER_HISTORY_SNAPSHOT)
    )
    quarantined = CUSTOMER_RULES.set_aside(
        read_raw(spark, odd_folder, "customer_extracts")
    )
    assert_rows(job.read_quarantine(), collect_sorted_rows(quarantined))


def test_search_answers(run_roughly, stated):
    job = run_roughly(SearchAnswersStream, "answers")
    assert_matches_duckdb(job.read(), stated(sql.STREAM_SEARCH_ANSWERS))
