"""Entry points that run each streaming job over all available raw data in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from retailmart.plans.retail.customer_history import CUSTOMER_RULES, with_version_number
from retailmart.sources.raw import stream_raw
from retailmart.streaming.ingest import EventDedupStream, LogIngestStream
from retailmart.streaming.job import StreamJob
from retailmart.streaming.metrics import ClosedDaysStream, DailyMetricsStream
from retailmart.streaming.retail import CustomerHistoryStream, OrderUpsertStream
from retailmart.streaming.search import SearchAnswersStream
from retailmart.streaming.sessions import PurchaseAttributionStream, UserSessionsStream
from retailmart.workspace import scratch_path


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily metrics from the event stream."""
    return _run_stream_job(DailyMetricsStream, spark, data_dir)


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's on-time and late events."""
    return _run_stream_job(ClosedDaysStream, spark, data_dir)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log files and return each file's line counts by outcome."""
    return _run_stream_job(LogIngestStream, spark, data_dir)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the earliest delivery of each."""
    return _run_stream_job(EventDedupStream, spark, data_dir)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return _run_stream_job(UserSessionsStream, spark, data_dir)


def stream_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the page views in the preceding 30 minutes."""
    return _run_stream_job(PurchaseAttributionStream, spark, data_dir)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from a stream of order changes."""
    return _run_stream_job(OrderUpsertStream, spark, data_dir)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with version numbers, from a stream of extracts."""
    return with_version_number(
        _run_stream_job(CustomerHistoryStream, spark, data_dir)
    ).select(
        "customer_id", "version", *CUSTOMER_RULES.tracked, "valid_from", "valid_to"
    )


def stream_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching document for each streamed search request."""
    return _run_stream_job(SearchAnswersStream, spark, data_dir)


def _run_stream_job(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind.for_raw_tables(spark, data_dir, scratch_path(spark, "stream"))
    return job.catch_up(stream_raw(spark, data_dir, job.source_table)).read()
