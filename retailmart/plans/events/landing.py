"""Landing: parse raw log lines once so downstream jobs read typed, date-partitioned data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import repartition_small_scan
from retailmart.sources.event_logs import (
    ACCEPTED,
    BAD_TIME,
    MALFORMED,
    MISSING_TIME,
    parse_log_lines,
)
from retailmart.sources.tables import publish
from retailmart.workspace import run_in_parallel, materialize, scratch_scope

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "session_id",
    "event_ts",
    "event_date",
)


def parse_for_routing(lines: DataFrame) -> DataFrame:
    """Parse and materialize lines for multiple outputs, dropping the raw text of accepted lines."""
    line = F.when(F.col("outcome") != ACCEPTED, F.col("line"))
    return materialize(
        parse_log_lines(repartition_small_scan(lines))
        .withColumn("line", line)
        .drop("timestamp")
    )


def select_typed_events(parsed: DataFrame, *outcomes: str) -> DataFrame:
    """Select events with the given parse outcomes, including ``line_id`` if present."""
    return parsed.filter(F.col("outcome").isin(*outcomes)).select(
        *_get_line_id_columns(parsed), *EVENT_COLUMNS
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Select raw lines that are malformed or lack a valid timestamp, with the ``reason``."""
    rejected = parsed.filter(F.col("outcome").isin(MALFORMED, MISSING_TIME, BAD_TIME))
    return rejected.select(
        *_get_line_id_columns(parsed),
        "file_name",
        F.col("outcome").alias("reason"),
        "line"
    )


def land_events(lines: DataFrame, root: str) -> DataFrame:
    """Overwrite the date-partitioned table at ``root`` with all events, including undated ones."""
    events = select_typed_events(
        parse_log_lines(repartition_small_scan(lines)), ACCEPTED, MISSING_TIME, BAD_TIME
    )
    return publish(events, root, "event_date")


def land_with_quarantine(
    lines: DataFrame, events_root: str, quarantine_root: str
) -> DataFrame:
    """Write accepted events and rejected lines to separate tables; return the quarantine table."""
    spark = lines.sparkSession
    with scratch_scope(spark):
        parsed = parse_for_routing(lines)
        _, quarantine = run_in_parallel(
            spark,
            lambda: publish(
                select_typed_events(parsed, ACCEPTED), events_root, "event_date"
            ),
            lambda: publish(select_rejected_lines(parsed), quarantine_root),
        )
    return quarantine


def _get_line_id_columns(parsed: DataFrame) -> list[str]:
    return ["line_id"] if "line_id" in parsed.columns else []
