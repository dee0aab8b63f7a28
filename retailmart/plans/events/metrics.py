"""Daily metrics: event counts and unique users per day and event type."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.sources.event_logs import read_events, with_event_time
from retailmart.sources.metric_files import (
    DEFAULT_PREFIX,
    get_metrics_location,
    publish_metrics,
)
from retailmart.sources.tables import Table

METRIC_KEYS = ["event_date", "event_type"]


def daily_metrics(
    events: DataFrame, exact: bool = False, rsd: float = 0.05
) -> DataFrame:
    """Compute ``event_count`` and ``unique_users`` per day and event type, keeping null keys.

    By default, users are estimated with relative standard deviation ``rsd``, which shuffles one
    small sketch per task and group. An exact count shuffles every distinct user.
    """
    unique_users = (
        F.count_distinct("user_id")
        if exact
        else F.approx_count_distinct("user_id", rsd)
    )
    return events.groupBy(METRIC_KEYS).agg(
        F.count("*").alias("event_count"), unique_users.alias("unique_users")
    )


def run_daily_metrics(
    spark: SparkSession, input_dir: str, output_dir: str, prefix: str = DEFAULT_PREFIX
) -> str:
    """Compute and publish daily metrics from JSON-lines logs, and return the output location."""
    location = get_metrics_location(output_dir, prefix)
    publish_metrics(daily_metrics(read_events(spark, input_dir)), location)
    return location


def store_daily_metrics(raw_events: DataFrame, root: str) -> None:
    """Overwrite the metrics table at ``root``, partitioned by date so single days can be rerun."""
    Table(raw_events.sparkSession, root, "event_date").replace(
        daily_metrics(with_event_time(raw_events))
    )


def rerun_day(raw_events: DataFrame, root: str, day: date) -> DataFrame:
    """Recompute and overwrite one date partition of the metrics table, and return the table."""
    # Timezone offsets are under a day, so this string range filter drops no matching events. Unlike
    # a filter on the parsed timestamp, it is pushed down to the scan and avoids parsing most rows.
    prefilter = F.col("timestamp").between(
        str(day - timedelta(1)), str(day + timedelta(2))
    )
    events = with_event_time(raw_events.filter(prefilter)).filter(
        F.col("event_date") == day
    )
    table = Table(raw_events.sparkSession, root, "event_date")
    table.replace_partitions({day}, daily_metrics(events))
    return table.read()
