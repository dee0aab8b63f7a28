"""Session summaries and within-session event transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import HOUR, seconds_between, time_bucket_start
from retailmart.operators.joins import filter_not_null
from retailmart.operators.ranking import top_k_per_group
from retailmart.operators.sequences import (
    HOT_KEY_ROWS,
    detect_hot_keys,
    with_previous_row,
)
from retailmart.sources.event_logs import EVENT_FIELDS

_SALT_BUCKETS = 256

# A session with fewer rows than this adds only a few megabytes to the task that sorts it.
_HOT_SESSION_ROWS = HOT_KEY_ROWS // 10

_TIMEZONE_START_POS = len("yyyy-MM-ddTHH:mm:ss") + 1


def summarize_sessions(
    events: DataFrame, hot_rows: int = _HOT_SESSION_ROWS
) -> DataFrame:
    """Return each session's time range, counts, entry and exit event types, and purchase flag.

    Redelivered events are deduplicated. Regular sessions are shuffled once. Hot sessions, those
    reaching ``hot_rows`` rows, are detected by sampling and use map-side partial aggregation at
    every step, so no single task receives an entire hot session.
    """
    # Given the parsed time, only the raw timestamp's timezone suffix can distinguish two events.
    valid_events = (
        filter_not_null(events, "session_id", "event_ts")
        .select(*EVENT_FIELDS, "event_ts")
        .withColumn("zone", F.substr("timestamp", F.lit(_TIMEZONE_START_POS)))
        .drop("timestamp")
    )
    hot_keys = detect_hot_keys(events, "session_id", hot_rows)
    if not hot_keys:
        return _aggregate_sessions(_deduplicate_by_session(valid_events))
    is_hot = F.col("session_id").isin(hot_keys)
    regular_sessions = _aggregate_sessions(
        _deduplicate_by_session(valid_events.filter(~is_hot))
    )
    return regular_sessions.unionByName(
        _aggregate_sessions(valid_events.filter(is_hot).distinct())
    )


def _deduplicate_by_session(events: DataFrame) -> DataFrame:
    """Deduplicate events with a shuffle and sort that ``_aggregate_sessions`` can reuse."""
    group_keys = ["session_id", "user_id"]
    columns = [*group_keys, *events.drop(*group_keys).columns]
    return top_k_per_group(
        events.repartition("session_id"), columns, ["event_ts"], 1
    ).drop("rank")


def _aggregate_sessions(distinct_events: DataFrame) -> DataFrame:
    # The flag sorts null event types last for the entry (min); for the exit (max) they already
    # sort lowest.
    entry_key = F.struct(
        "event_ts", F.col("event_type").isNull().alias("untyped"), "event_type"
    )
    return (
        distinct_events.groupBy("session_id", "user_id")
        .agg(
            F.count("*").alias("events"),
            F.min(entry_key).alias("entry"),
            F.max(F.struct("event_ts", "event_type")).alias("exit"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .groupBy("session_id")
        .agg(
            F.min("entry")["event_ts"].alias("started_at"),
            F.max("exit")["event_ts"].alias("ended_at"),
            F.sum("events").alias("events"),
            F.count("user_id").alias("users"),
            F.min("entry")["event_type"].alias("entry_type"),
            F.max("exit")["event_type"].alias("exit_type"),
            (F.sum("purchases") > 0).alias("purchased"),
        )
    )


def transitions(events: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Compute the count, share and mean time gap of each event type transition within sessions."""
    # Events with the same timestamp and type are interchangeable, so a hash-based salt can break
    # ties and split them across partitions.
    salted_events = (
        filter_not_null(events, "session_id", "event_ts", "event_type")
        .select("session_id", "event_ts", "event_type", "event_id")
        .distinct()
        .withColumn("lane", F.pmod(F.hash("event_id"), F.lit(_SALT_BUCKETS)))
        .drop("event_id")
    )
    order_by = ["event_ts", "event_type", "lane"]
    split_keys = [time_bucket_start("event_ts", HOUR), F.struct(*order_by)]
    hot_keys = detect_hot_keys(events, "session_id", hot_rows)
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        filter_not_null(
            with_previous_row(
                salted_events, "session_id", order_by, hot_keys, split_keys
            ),
            "previous",
        )
        .groupBy(
            F.col("previous.event_type").alias("from_type"),
            F.col("event_type").alias("to_type"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(seconds_between("previous.event_ts", "event_ts")).alias(
                "mean_gap_seconds"
            ),
        )
        .withColumn("share", F.col("transitions") / total_outgoing)
        .select("from_type", "to_type", "transitions", "share", "mean_gap_seconds")
    )
