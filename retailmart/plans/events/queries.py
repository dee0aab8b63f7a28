"""Entry points that run the event jobs on the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import instant, parse_strict_date, utc
from retailmart.plans.events import (
    audience,
    audits,
    engagement,
    landing,
    metrics,
    monitoring,
    prediction,
    sessions,
    summary,
)
from retailmart.plans.events.maintenance import EventArchive
from retailmart.sources.event_logs import EVENT_FIELDS, with_event_time, write_log_lines
from retailmart.sources.exports import export_sorted_json
from retailmart.sources.metric_files import read_metrics
from retailmart.sources.raw import read_raw
from retailmart.sources.tables import publish
from retailmart.workspace import scratch_path

# Fixed run times and prediction cutoffs for these jobs.
FIRST_METRICS_RUN_AT = utc("2025-04-02")
RERUN_DAY = date(2025, 4, 1)
PREDICT_SESSIONS_FROM = utc("2025-04-14")
FORECAST_FROM = date(2025, 4, 21)


def daily_event_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily metrics from the JSON-lines logs and read them back."""
    log_dir = _prepare_log_files(spark, data_dir)
    output_dir = scratch_path(spark, "metrics")
    published = read_metrics(
        spark, metrics.run_daily_metrics(spark, log_dir, output_dir)
    )
    return published.withColumn("event_date", parse_strict_date("event_date"))


def events_to_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily metrics from the JSON-lines logs and summarise the published files."""
    log_dir = _prepare_log_files(spark, data_dir)
    output_dir = scratch_path(spark, "metrics")
    return summary.run_logs_to_summary(spark, log_dir, output_dir)


def daily_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event counts and approximate unique users per event type."""
    return metrics.daily_metrics(_events(spark, data_dir))


def daily_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event counts and exact unique users per event type."""
    return metrics.daily_metrics(_events(spark, data_dir), exact=True)


def metrics_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics as of a midnight cutoff, then backfill the previous day with late events."""
    raw = read_raw(spark, data_dir, "raw_events")
    root = scratch_path(spark, "metrics")
    metrics.store_daily_metrics(
        raw.filter(F.col("landed_at") < instant(FIRST_METRICS_RUN_AT)), root
    )
    return metrics.rerun_day(raw, root, RERUN_DAY)


def metrics_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived metrics files into typed rows."""
    return summary.parse_metric_records(read_raw(spark, data_dir, "metric_lines"))


def metrics_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals, event counts by type and the date range for each archived metrics file."""
    return summary.summarize_files(read_raw(spark, data_dir, "metric_lines"))


def event_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log lines into a typed event table partitioned by date."""
    lines = read_raw(spark, data_dir, "event_lines")
    return landing.land_events(lines, scratch_path(spark, "events"))


def event_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs and return the quarantined lines with their rejection reasons."""
    lines = read_raw(spark, data_dir, "event_lines")
    root = scratch_path(spark, "landing")
    return landing.land_with_quarantine(lines, f"{root}/events", f"{root}/quarantine")


def event_table_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate files per delivery, compact them and return a per-partition report."""
    archive = EventArchive(spark, scratch_path(spark, "events"))
    archive.deliver(read_raw(spark, data_dir, "raw_events"))
    return archive.compact(remove_superseded=True)


def events_sorted_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as JSON lines with sorted keys."""
    events = read_raw(spark, data_dir, "raw_events").select(*EVENT_FIELDS)
    return export_sorted_json(events, scratch_path(spark, "export"))


def event_count_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an event type's count dropped sharply."""
    return monitoring.detect_count_drops(_events(spark, data_dir))


def ingestion_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion latency statistics."""
    return monitoring.compute_ingestion_latency(_events(spark, data_dir))


def error_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the error rate exceeded 2% for more than ten minutes."""
    return monitoring.detect_error_incidents(_events(spark, data_dir))


def unique_users_estimate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily unique user estimates with the exact counts."""
    return audits.compute_estimation_errors(_events(spark, data_dir))


def event_redeliveries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting redeliveries per arrival date."""
    return audits.count_redeliveries(read_raw(spark, data_dir, "raw_events"))


def event_log_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the logs, including those that no job reads."""
    return audits.profile_log_fields(read_raw(spark, data_dir, "event_lines"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per logged session."""
    return sessions.summarize_sessions(_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between consecutive event types within sessions."""
    return sessions.transitions(_events(spark, data_dir))


def signup_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who convert from first page view to signup to purchase within a week."""
    return engagement.compute_funnel(_events(spark, data_dir), engagement.SIGNUP_FUNNEL)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort that returns in each later week."""
    return engagement.compute_weekly_retention(_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts."""
    return engagement.count_rolling_active_users(_events(spark, data_dir))


def unique_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, monthly and overall unique users from stored daily sketches."""
    sketches = audience.build_daily_user_sketches(_events(spark, data_dir))
    return audience.roll_up_users(publish(sketches, scratch_path(spark, "daily_users")))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap for each pair of event types."""
    return audience.estimate_audience_overlaps(read_raw(spark, data_dir, "raw_events"))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for 1% or more of a week's events."""
    return audience.find_weekly_heavy_hitters(_events(spark, data_dir))


def visitor_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge device and account ids into identities based on shared sessions."""
    return audience.stitch_identities(read_raw(spark, data_dir, "raw_events"))


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post-cutoff session's purchase probability from its first two minutes."""
    return prediction.predict_purchase_propensity(
        _events(spark, data_dir), PREDICT_SESSIONS_FROM
    )


def event_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual daily counts per event type."""
    return prediction.forecast_volume(_events(spark, data_dir), FORECAST_FROM)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(read_raw(spark, data_dir, "raw_events"))


def _prepare_log_files(spark: SparkSession, data_dir: str) -> str:
    log_dir = scratch_path(spark, "logs")
    write_log_lines(read_raw(spark, data_dir, "event_lines"), log_dir)
    return log_dir
