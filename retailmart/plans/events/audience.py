"""Audience analytics: unique user rollups, audience overlap, heavy hitters and identity stitching.

Estimates use fixed-size mergeable sketches, which avoids shuffling user ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.graph import group_linked_members
from retailmart.operators.joins import filter_not_null, explode_range
from retailmart.operators.ranking import with_global_row_number
from retailmart.workspace import materialize

# Distinct-count sketches have 2 ** 14 slots, for a standard error below 1%.
_SKETCH_BITS = 14


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute ``event_count`` and a HyperLogLog sketch of ``users`` per day and event type."""
    return (
        filter_not_null(events, "event_date")
        .groupBy("event_date", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(_user_hash(), _SKETCH_BITS).alias("users"),
        )
    )


def roll_up_users(sketches: DataFrame) -> DataFrame:
    """Roll up event counts and unique users per event type by week, by month and overall."""
    periods = F.create_map(
        *(F.lit("week"), F.trunc("event_date", "week")),
        *(F.lit("month"), F.trunc("event_date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy("period", "period_start", "event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
        )
    )


def estimate_audience_overlaps(events: DataFrame) -> DataFrame:
    """Estimate the size of the user union and intersection for each pair of event types.

    All pairs are computed from one theta sketch per event type.
    """
    sketches = materialize(
        filter_not_null(events, "user_id", "event_type")
        .groupBy("event_type")
        .agg(F.theta_sketch_agg(_user_hash(), _SKETCH_BITS).alias("users"))
    )
    indexed_sketches = with_global_row_number(sketches, "event_type")
    sketches_b = indexed_sketches.toDF("type_b", "users_b", "position_b")
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return (
        explode_range(sketches_b, "position_a", F.lit(1), F.col("position_b") - 1)
        .join(indexed_sketches.toDF("type_a", "users_a", "position_a"), "position_a")
        .select(
            "type_a",
            "type_b",
            union_size.alias("either_users"),
            F.least(intersection_size, union_size).alias("both_users"),
        )
    )


def find_weekly_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users with at least ``min_share`` of a week's events.

    The result is approximate and may also include users above 3/4 of ``min_share``.
    """
    threshold = 0.75 * min_share
    # Tracking 40 / min_share users keeps the frequent-items sketch error below min_share / 10.
    k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(40 / min_share))
    top_users = F.call_function("approx_top_k", F.col("user_id"), k, max_items_tracked)
    return (
        filter_not_null(events, "user_id", "event_date")
        .groupBy(F.trunc("event_date", "week").alias("week_start"))
        .agg(top_users.alias("leaders"), F.count("*").alias("week_events"))
        .select(
            "week_start", F.inline("leaders").alias("user_id", "events"), "week_events"
        )
        .filter(F.col("events") >= threshold * F.col("week_events"))
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Merge user ids linked by shared sessions, directly or transitively, into identities."""
    user_sessions = events.filter(F.col("user_id") != "").select(
        "user_id", F.nullif("session_id", F.lit("")).alias("session_id")
    )
    identities = group_linked_members(user_sessions, "user_id", "session_id")
    return identities.toDF("user_id", "identity_id", "identity_size")


def _user_hash() -> Column:
    """Hash non-null user ids, because sketches skip empty strings but '' is a valid id."""
    return F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
