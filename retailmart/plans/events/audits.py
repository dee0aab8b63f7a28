"""Data quality audits for the daily metrics: estimation error, duplicates and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.json_text import parse_json_object
from retailmart.functions.text import strip
from retailmart.functions.times import utc_day
from retailmart.operators.joins import lookup, repartition_small_scan
from retailmart.plans.events.metrics import METRIC_KEYS, daily_metrics
from retailmart.sources.event_logs import DELIVERY_ORDER, EVENT_FIELDS


def compute_estimation_errors(events: DataFrame) -> DataFrame:
    """Compare exact unique users with the published estimate per day and event type."""
    # Duplicates do not affect the estimate, so both counts can use the deduplicated users.
    users = (
        events.filter(F.col("user_id").isNotNull())
        .select(*METRIC_KEYS, "user_id")
        .distinct()
    )
    counts = daily_metrics(users).toDF(*METRIC_KEYS, "exact_users", "estimated_users")
    return counts.withColumn(
        "relative_error", F.col("estimated_users") / F.col("exact_users") - 1
    )


def count_redeliveries(raw_events: DataFrame) -> DataFrame:
    """Count ``new``, ``repeated``, ``conflicting`` and ``without_id`` rows per arrival date.

    A later row with a known event id is a duplicate if its payload matches the first delivery,
    and a conflict otherwise. The daily metrics count both as events.
    """
    delivery = F.struct(*DELIVERY_ORDER)
    first_deliveries = raw_events.groupBy("event_id").agg(
        F.min(delivery).alias("first")
    )
    delivery_counts = raw_events.groupBy("event_id", *DELIVERY_ORDER).count()
    first, count = F.col("first"), F.col("count")
    matches_first = delivery == first.withField("landed_at", F.col("landed_at"))
    new_count = F.count_if(delivery == first)
    return (
        lookup(delivery_counts, first_deliveries, "event_id", "left")
        .groupBy(utc_day("landed_at").alias("landed_on"))
        .agg(
            new_count.alias("new"),
            (F.sum(F.when(matches_first, count).otherwise(0)) - new_count).alias(
                "repeated"
            ),
            F.sum(F.when(~matches_first, count).otherwise(0)).alias("conflicting"),
            F.sum(F.when(first.isNull(), count).otherwise(0)).alias("without_id"),
        )
    )


def profile_log_fields(lines: DataFrame) -> DataFrame:
    """Report the line count and the first and last arrival time of each top-level log field.

    Readers use a fixed schema, so they silently ignore fields that a collector adds or renames.
    Those fields appear here with ``declared`` set to false.
    """
    is_object = parse_json_object("line", EVENT_FIELDS).isNotNull()
    fields = F.when(is_object, F.array_distinct(F.json_object_keys(strip("line"))))
    return (
        repartition_small_scan(lines)
        .select("landed_at", F.explode(fields).alias("field"))
        .groupBy("field")
        .agg(
            F.col("field").isin(*EVENT_FIELDS).alias("declared"),
            F.count("*").alias("lines"),
            F.min("landed_at").alias("first_at"),
            F.max("landed_at").alias("last_at"),
        )
    )
