"""Operations on ordered rows per key: skew-aware lag and merging of nearby time spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import seconds_between
from retailmart.operators.joins import filter_not_null, union_all

# Keys with more rows than this are too large to sort in a single task.
HOT_KEY_ROWS = 500_000

# Any hot key beyond this limit has fewer rows than a single core processes on a large cluster.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def detect_hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> list:
    """Estimate from a sample which keys have at least ``hot_rows`` rows.

    The result only selects between two exact plans, so errors affect performance, not correctness.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    counts = (
        filter_not_null(df.select(key), key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = counts.filter(F.col("count") >= hot_rows * fraction).orderBy(
        F.desc("count")
    )
    return [row[key] for row in hot_keys.take(_MAX_HOT_KEYS)]


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_keys: Sequence,
    buckets: Sequence[Column],
) -> DataFrame:
    """Add ``previous``: the preceding row's non-key columns per ``key``, null for the first row.

    Keys must not be null. Non-skewed keys use a single window. ``hot_keys`` are split by
    ``buckets``, expressions ordered coarse to fine that each group consecutive rows. The lag is
    computed in the finest buckets, and only each bucket's first and last rows go to the next level.
    """
    row = F.struct(
        *order_by, *(name for name in df.columns if name not in (key, *order_by))
    )
    previous = F.lag(row).over(Window.partitionBy(key).orderBy(*order_by))
    if not hot_keys:
        return df.withColumn("previous", previous)

    is_hot = F.col(key).isin(list(hot_keys))
    bucket_cols = [f"slice_{depth}" for depth in range(len(buckets))]
    spans = (
        df.filter(is_hot)
        .select(key, row, row, *buckets)
        .toDF(key, "first", "last", *bucket_cols)
    )
    results = [df.filter(~is_hot).withColumn("previous", previous)]
    for depth in range(len(bucket_cols), -1, -1):
        partition_cols = [key, *bucket_cols[:depth]]
        previous_span_end = F.lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        with_previous = spans.select(
            key, "first.*", previous_span_end.alias("previous")
        )
        results.append(
            filter_not_null(with_previous, "previous") if depth else with_previous
        )
        spans = spans.groupBy(*partition_cols).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return union_all(results)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap_seconds`` apart.

    Spans run from ``started_at`` to ``ended_at``; their other columns are summed. A single task
    processes all spans of a key, so callers should pre-aggregate events to one span per time slot.
    This bounds the spans per key by the number of time slots, regardless of event volume.
    """
    measures = [
        name for name in spans.columns if name not in (*keys, "started_at", "ended_at")
    ]
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_breaks", seconds_between(max_prior_end, "started_at") > max_gap_seconds
        )
        .withColumn("_run", F.count_if("_breaks").over(key_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("_run")
    )
