"""Event feed monitoring: volume drops, ingestion latency and error spikes.

Like the other event jobs, these expect the output of ``with_event_time``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    seconds_between,
    time_bucket_start,
)
from retailmart.operators.joins import filter_not_null
from retailmart.operators.ranking import exact_quantiles
from retailmart.operators.sequences import merge_spans
from retailmart.workspace import materialize

_DAYS_PER_WEEK = 7


def detect_count_drops(
    events: DataFrame, min_prior_count: int = 21, alert_ratio: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find days when an event type's count fell below ``alert_ratio`` of its prior 7-day mean.

    A missing event type counts as 0, provided the day has at least one event.
    """
    day_offset, count = F.col("ahead"), F.col("count")
    weekly_rate = _DAYS_PER_WEEK * F.col("event_count")
    prior_count = F.col("prior_week_count")
    return (
        filter_not_null(events, "event_date", "event_type")
        .groupBy("event_date", "event_type")
        .count()
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK))))
        .groupBy(F.date_add("event_date", day_offset).alias("event_date"), "event_type")
        .agg(
            F.sum(F.when(day_offset == 0, count).otherwise(0)).alias("event_count"),
            F.sum(F.when(day_offset > 0, count).otherwise(0)).alias("prior_week_count"),
        )
        .withColumn(
            "day_count", F.sum("event_count").over(Window.partitionBy("event_date"))
        )
        .filter((F.col("day_count") > 0) & (prior_count >= min_prior_count))
        .filter(
            weekly_rate * alert_ratio.denominator < prior_count * alert_ratio.numerator
        )
        .withColumn("ratio", weekly_rate / prior_count)
        .drop("day_count")
    )


def compute_ingestion_latency(
    events: DataFrame, max_delay_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Compute total, untimed and late event counts and exact latency quantiles per arrival hour."""
    delay, count = F.col("delay"), F.col("count")
    histogram = materialize(
        events.groupBy(
            time_bucket_start("landed_at", HOUR).alias("landed_hour"),
            seconds_between("event_ts", "landed_at").alias("delay"),
        ).count()
    )
    totals = histogram.groupBy("landed_hour").agg(
        F.sum(count).alias("events"),
        F.sum(F.when(delay.isNull(), count).otherwise(0)).alias("untimed"),
        F.sum(F.when(delay > max_delay_seconds, count).otherwise(0)).alias("late"),
    )
    quantiles = {
        "median_seconds": Fraction(1, 2),
        "p95_seconds": Fraction(95, 100),
        "max_seconds": Fraction(1),
    }
    delay_quantiles = exact_quantiles(histogram, ["landed_hour"], "delay", quantiles)
    return totals.join(delay_quantiles, "landed_hour", "left")


def detect_error_incidents(
    events: DataFrame,
    max_error_rate: Fraction = Fraction(2, 100),
    duration_threshold_seconds: int = 10 * MINUTE,
    bucket_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Find sustained runs of consecutive time buckets with error rates above ``max_error_rate``."""
    error_count = F.col("errors")
    event_count = F.col("events")
    high_error_buckets = (
        filter_not_null(events, "event_ts")
        .groupBy(time_bucket_start("event_ts", bucket_seconds).alias("started_at"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "error").alias("errors"),
        )
        .filter(
            error_count * max_error_rate.denominator
            > event_count * max_error_rate.numerator
        )
        .withColumn("ended_at", add_seconds("started_at", bucket_seconds))
    )
    return (
        merge_spans(high_error_buckets, [], max_gap_seconds=0)
        .filter(seconds_between("started_at", "ended_at") > duration_threshold_seconds)
        .withColumn("error_rate", error_count / event_count)
    )
