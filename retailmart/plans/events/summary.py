"""List and summarize published metrics files. Malformed lines are skipped and logged.

``daily_unique_users_sum`` sums the per-row counts, so it counts a user once per day and event
type. For distinct users over a longer period, see ``audience``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.functions.times import parse_strict_date
from retailmart.operators.joins import repartition_small_scan
from retailmart.plans.events.metrics import run_daily_metrics
from retailmart.sources.metric_files import (
    DEFAULT_PREFIX,
    select_metric_records,
    get_metrics_location,
    parse_metric_lines,
    read_metric_lines,
)
from retailmart.workspace import materialize

log = logging.getLogger(__name__)

# Fallback for records with a null or empty event type.
UNKNOWN_TYPE = "unknown"


def parse_metric_records(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into typed metric records, preserving the other columns."""
    return select_metric_records(_parse_and_report(lines))


def summarize_metrics(records: DataFrame) -> DataFrame:
    """Aggregate one file's records into a single summary row, even if the input is empty.

    The row has ``total_events``, an ``events_by_type`` map, ``daily_unique_users_sum`` and a
    ``date_range`` struct (``start``, ``end``) that is null if no record has a valid date.
    """
    type_counts = F.sort_array(F.collect_list(F.struct("event_type", "type_events")))
    date_range = F.struct(
        F.min("start_date").alias("start"), F.max("end_date").alias("end")
    )
    return _totals(records, _event_type_or_unknown()).agg(
        F.coalesce(F.sum("type_events"), F.lit(0)).alias("total_events"),
        F.map_from_entries(type_counts).alias("events_by_type"),
        F.when(date_range["start"].isNotNull(), date_range).alias("date_range"),
        F.coalesce(F.sum("users"), F.lit(0)).alias("daily_unique_users_sum"),
    )


def summarize_totals(records: DataFrame) -> DataFrame:
    """Return a flat version of ``summarize_metrics`` that counts types instead of listing them."""
    unknown_events = F.when(F.col("event_type") == UNKNOWN_TYPE, F.col("type_events"))
    return _totals(records, _event_type_or_unknown()).agg(
        F.coalesce(F.sum("type_events"), F.lit(0)).alias("total_events"),
        F.count("*").alias("event_types"),
        F.coalesce(F.sum(unknown_events), F.lit(0)).alias("unknown_events"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.coalesce(F.sum("users"), F.lit(0)).alias("daily_unique_users_sum"),
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Summarize (``prefix``, ``line``) rows from many files into one row per file and event type.

    File-level totals repeat on each row. A file with no records yields one row with a null type.
    """
    file_window = Window.partitionBy("prefix")
    event_type = F.when(F.col("is_record"), _event_type_or_unknown())
    return (
        _totals(_parse_and_report(lines), event_type, "prefix")
        .select(
            "prefix",
            "event_type",
            "type_events",
            F.sum("type_events").over(file_window).alias("total_events"),
            F.sum("users").over(file_window).alias("daily_unique_users_sum"),
            F.min("start_date").over(file_window).alias("start_date"),
            F.max("end_date").over(file_window).alias("end_date"),
            F.count("event_type").over(file_window).alias("types"),
        )
        .filter(F.col("event_type").isNotNull() | (F.col("types") == 0))
        .drop("types")
    )


def read_published_records(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Read the records published under a prefix, or return an empty DataFrame if there are none."""
    return parse_metric_records(
        read_metric_lines(spark, get_metrics_location(folder, prefix))
    )


def summarize_published(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Summarize the metrics published under a prefix without reading the raw logs."""
    return summarize_metrics(read_published_records(spark, folder, prefix))


def run_logs_to_summary(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish daily metrics from raw logs, then run ``summarize_totals`` on the published files."""
    run_daily_metrics(spark, input_folder, output_folder, prefix)
    return summarize_totals(read_published_records(spark, output_folder, prefix))


def _parse_and_report(lines: DataFrame) -> DataFrame:
    parsed = materialize(parse_metric_lines(repartition_small_scan(lines)))
    malformed_count, example = parsed.agg(
        F.count("malformed_line"), F.min("malformed_line")
    ).first()
    if malformed_count:
        log.warning(
            "Skipping %d malformed metric lines, such as %.120r",
            malformed_count,
            example,
        )
    return parsed


def _event_type_or_unknown() -> Column:
    return F.when(F.col("event_type") != "", F.col("event_type")).otherwise(
        UNKNOWN_TYPE
    )


def _totals(records: DataFrame, event_type: Column, *group_keys: str) -> DataFrame:
    return records.groupBy(*group_keys, event_type.alias("event_type")).agg(
        F.coalesce(F.sum("event_count"), F.lit(0)).alias("type_events"),
        F.coalesce(F.sum("unique_users"), F.lit(0)).alias("users"),
        F.min(parse_strict_date("event_date")).alias("start_date"),
        F.max(parse_strict_date("event_date")).alias("end_date"),
    )
