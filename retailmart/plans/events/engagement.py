"""Exact conversion and retention metrics.

Events are deduplicated to one row per user and day or week before any per-user window, so even the
most active user's window partition is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import DAY, add_seconds, utc_day
from retailmart.operators.joins import filter_not_null, lookup, union_all
from retailmart.workspace import materialize

# Ordered funnel steps, mapping each output column to the event type that completes the step.
SIGNUP_FUNNEL = {"viewers": "page_view", "signups": "signup", "purchasers": "purchase"}


def compute_funnel(
    events: DataFrame, steps: dict[str, str], window_seconds: int = 7 * DAY
) -> DataFrame:
    """Count users per ``entry_date`` who complete each step in order within the conversion window.

    A user enters at their earliest event of the first step. Each subsequent step matches their
    earliest event of that type at or after the previous step.
    """
    (entry_name, entry_type), *later_steps = steps.items()
    event_type = F.col("event_type")
    event_ts = F.col("event_ts")
    # For the entry type, usually the most frequent, only each user's earliest event is needed.
    later_step_ts = F.when(
        event_type.isin([step_type for _, step_type in later_steps]), event_ts
    )
    step_events = materialize(
        filter_not_null(events, "user_id", "event_ts")
        .filter(event_type.isin(*steps.values()))
        .groupBy("user_id", "event_type", later_step_ts)
        .agg(F.min(event_ts).alias("event_ts"))
        .select("user_id", "event_type", "event_ts")
    )
    users = step_events.filter(event_type == entry_type).select(
        "user_id", event_ts.alias("entered_at"), event_ts.alias("reached_at")
    )
    users_by_step = [users.withColumn("step", F.lit(entry_name))]
    in_window = event_ts.between(
        F.col("reached_at"), add_seconds("entered_at", window_seconds)
    )
    for name, step_type in later_steps:
        users = (
            lookup(
                step_events.filter(event_type == step_type),
                users,
                "user_id",
                where=in_window,
            )
            .groupBy("user_id", "entered_at")
            .agg(F.min(event_ts).alias("reached_at"))
        )
        users_by_step.append(users.withColumn("step", F.lit(name)))
    return (
        union_all(users_by_step)
        .groupBy(utc_day("entered_at").alias("entry_date"))
        .agg(*(F.count_if(F.col("step") == name).alias(name) for name in steps))
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort that is active in its first and each later week."""
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        filter_not_null(events, "user_id", "event_date")
        .select("user_id", F.trunc("event_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def count_rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct users over each trailing window, as ``users_<n>d``, per day with events.

    Only a user's latest visit counts within a window. A visit stays the latest until the user's
    next one, so visits can be pre-aggregated by date and gap before being exploded into the days
    they cover.
    """
    next_visit = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_covered = F.least(
        F.datediff(next_visit, "event_date"), F.lit(max(window_days))
    )
    age = F.col("age")
    return (
        filter_not_null(events, "user_id", "event_date")
        .select("user_id", "event_date")
        .distinct()
        .withColumn("covered", days_covered)
        .groupBy("event_date", "covered")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            F.bool_or(age == 0).alias("has_events"),
            *(
                F.sum(F.when(age < n, F.col("count"))).alias(f"users_{n}d")
                for n in window_days
            ),
        )
        .filter("has_events")
        .drop("has_events")
    )
