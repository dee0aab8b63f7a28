"""Order change feed analytics: status durations, daily backlog and late-arriving changes."""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import distinct_times, instant, seconds_between, utc_day
from retailmart.operators.joins import filter_not_null, lookup
from retailmart.operators.ranking import exact_quantiles
from retailmart.operators.sequences import (
    HOT_KEY_ROWS,
    detect_hot_keys,
    with_previous_row,
)
from retailmart.plans.retail.models import with_order_date
from retailmart.plans.retail.order_fact import CHANGE_ORDER, OrderFact
from retailmart.workspace import materialize, scratch_path, scratch_scope


def compute_status_durations(
    order_loads: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count each status transition and summarize the time spent in the previous status."""
    changes = _select_status_changes(order_loads)
    hot_keys = detect_hot_keys(changes, "order_id", hot_rows)
    bucket_exprs = [
        utc_day("updated_at"),
        F.struct("updated_at", F.shiftright("change_id", 16)),
    ]

    status_starts = (
        with_previous_row(changes, "order_id", CHANGE_ORDER, hot_keys, bucket_exprs)
        .filter(~F.col("previous.status").eqNullSafe(F.col("status")))
        .drop("previous")
    )
    histogram = materialize(
        filter_not_null(
            with_previous_row(
                status_starts, "order_id", CHANGE_ORDER, hot_keys, bucket_exprs
            ),
            "previous",
        )
        .groupBy(
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
            seconds_between("previous.updated_at", "updated_at").alias("seconds"),
        )
        .count()
    )
    transition_keys = ["from_status", "to_status"]
    total_seconds = F.sum(F.col("seconds").cast("double") * F.col("count"))
    totals = histogram.groupBy(transition_keys).agg(
        F.sum("count").alias("moves"),
        (total_seconds / F.sum("count")).alias("mean_seconds"),
    )
    quantiles = {"median_seconds": Fraction(1, 2), "max_seconds": Fraction(1)}
    return totals.join(
        exact_quantiles(histogram, transition_keys, "seconds", quantiles),
        transition_keys,
    )


def compute_daily_backlog(order_loads: DataFrame) -> DataFrame:
    """Count end-of-day ``orders`` per status, for each UTC day on which orders entered or left it.

    Only an order's last status of the day counts, so window partitions hold one row per day.
    """
    status = F.col("status")
    previous_status = F.col("before")
    deltas = F.array(
        F.struct(status, F.lit(1).alias("step")),
        F.struct(previous_status.alias("status"), F.lit(-1).alias("step")),
    )
    net_change = F.col("entered") - F.col("departed")
    return (
        _select_status_changes(order_loads)
        .groupBy("order_id", utc_day("updated_at").alias("day"))
        .agg(F.max(F.struct(*CHANGE_ORDER, status))["status"].alias("status"))
        .withColumn(
            "before", F.lag(status).over(Window.partitionBy("order_id").orderBy("day"))
        )
        .filter(~status.eqNullSafe(previous_status))
        .select("day", F.inline(deltas))
        .filter(status.isNotNull())
        .groupBy("day", status)
        .agg(
            F.count_if(F.col("step") > 0).alias("entered"),
            F.count_if(F.col("step") < 0).alias("departed"),
        )
        .withColumn(
            "orders", F.sum(net_change).over(Window.partitionBy(status).orderBy("day"))
        )
    )


def compute_lookback_coverage(
    order_loads: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Count ``changes`` by required ``lookback_days``, with the cumulative share in ``covered``.

    A change's required lookback is the number of days its order date precedes the high-water mark
    at load time. High-water marks come from replaying the loads through the incremental merge.
    The initial full load is excluded, as are rows that the merge always skips: changes without an
    order date and orders without line items.
    """
    spark, watermarks = order_loads.sparkSession, []
    with scratch_scope(spark):
        fact = OrderFact(spark, scratch_path(spark, "fct_orders"))
        for previous_loaded_at, loaded_at in pairwise(
            distinct_times(order_loads, "loaded_at")
        ):
            fact.apply_load(order_loads, order_items, previous_loaded_at)
            watermarks.append(
                F.when(F.col("loaded_at") == instant(loaded_at), fact.mark())
            )
    watermark = F.coalesce(*watermarks, F.lit(None).cast("date"))
    dated_changes = filter_not_null(
        with_order_date(order_loads).withColumn("mark", watermark), "order_date", "mark"
    )
    # The unpartitioned windows below only process one row per lookback value.
    required_lookback = F.greatest(F.datediff("mark", "order_date"), F.lit(0))
    change_count = F.sum("changes")
    return (
        lookup(
            dated_changes,
            order_items.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
        .groupBy(required_lookback.alias("lookback_days"))
        .agg(F.count("*").alias("changes"))
        .withColumn("covered", change_count.over(Window.orderBy("lookback_days")))
        .withColumn(
            "covered", F.col("covered") / change_count.over(Window.partitionBy())
        )
    )


def _select_status_changes(order_loads: DataFrame) -> DataFrame:
    columns = ["order_id", "status", *CHANGE_ORDER]
    return filter_not_null(order_loads, *columns).select(columns)
