"""Parse interaction events from JSON Lines log files or DataFrames of raw event fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.evaluation import evaluate_once
from retailmart.functions.json_text import parse_json_object
from retailmart.functions.text import percent_decode, strip
from retailmart.functions.times import parse_event_time, utc_day

# Every field is read as a string, because collectors log some IDs as numbers.
EVENT_FIELDS = {
    "event_id": "string",
    "user_id": "string",
    "event_type": "string",
    "timestamp": "string",
    "session_id": "string",
}

# Deduplication order: for each event ID, the row that sorts first is the first delivery.
DELIVERY_ORDER = ("landed_at", "timestamp", "user_id", "event_type", "session_id")

# Possible outcomes of parsing a log line.
BLANK = "blank"
MALFORMED = "malformed"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"
ACCEPTED = "accepted"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the log files at ``path`` as rows of ``file_name`` and ``line``."""
    return _select_lines_with_file_name(spark.read.text(path, lineSep="\n"))


def stream_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream log files as they arrive, with the same schema as ``read_log_lines``."""
    return _select_lines_with_file_name(spark.readStream.text(folder, lineSep="\n"))


def write_log_lines(lines: DataFrame, folder: str) -> None:
    """Restore archived lines as log files in a new folder.

    Embedded newlines would split a record, so they are replaced with tabs, which JSON allows in the
    same positions.
    """
    lines.select(F.replace("line", F.lit("\n"), F.lit("\t"))).write.text(folder)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding the event fields, event time and parse ``outcome``."""
    parsed = lines.withColumn(
        "event", evaluate_once(parse_json_object("line", EVENT_FIELDS))
    )
    failure_reason = F.when(strip("line") == "", BLANK).otherwise(MALFORMED)
    outcome = (
        F.when(F.col("event").isNull(), failure_reason)
        .when(F.col("timestamp").isNull(), MISSING_TIME)
        .when(F.col("event_ts").isNull(), BAD_TIME)
        .otherwise(ACCEPTED)
    )
    events = with_event_time(parsed.select("*", "event.*"))
    return events.withColumn("outcome", outcome).drop("event")


def read_events(
    spark: SparkSession, path: str, drop_malformed: bool = False
) -> DataFrame:
    """Read events from log files. Unless dropped, malformed lines become rows with null fields."""
    skipped_outcomes = [BLANK, MALFORMED] if drop_malformed else [BLANK]
    parsed = parse_log_lines(read_log_lines(spark, path))
    return parsed.filter(~F.col("outcome").isin(skipped_outcomes)).drop(
        "file_name", "line", "outcome"
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` and UTC ``event_date``, both null if ``timestamp`` is missing or invalid."""
    timestamped = events.withColumn(
        "event_ts", evaluate_once(parse_event_time("timestamp"))
    )
    return timestamped.withColumn("event_date", utc_day("event_ts"))


def _select_lines_with_file_name(df: DataFrame) -> DataFrame:
    return df.select(percent_decode("_metadata.file_name"), "value").toDF(
        "file_name", "line"
    )
