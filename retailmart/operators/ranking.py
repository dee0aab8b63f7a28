"""Top-k rows, global row numbers and exact quantiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.operators.joins import lookup
from retailmart.workspace import materialize

# Scores are rounded before ranking so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9

_BANDS_PER_DOUBLING = 16


def score_desc(score: Column | str) -> Column:
    """Return a descending sort expression for a score rounded to ``SCORE_DECIMALS``."""
    return F.round(score, SCORE_DECIMALS).desc()


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies a constant limit on ``row_number`` both before and after the shuffle, so a
    skewed group shuffles only ``k`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def max_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by`` (nulls lowest), plus any ``aggregates``."""
    max_row = F.max(_sortable_struct(df, key, order_by)).alias("_row")
    return df.groupBy(key).agg(max_row, *aggregates).select("*", "_row.*").drop("_row")


def min_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the minimum row per key by ``order_by`` (nulls lowest)."""
    min_row = F.min(_sortable_struct(df, key, order_by)).alias("_row")
    return df.groupBy(key).agg(min_row).select(key, "_row.*").select(df.columns)


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number as ``position``. The ordering must not have ties.

    Each task sorts and numbers one range partition. Only the partition sizes, one row per task,
    are moved to a single partition to compute the offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = numbered.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("end")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("end")
    joined = numbered.join(
        F.broadcast(sizes.select("_range", offset.alias("_offset"))), "_range"
    )
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias("position")
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile q per group as the ceil(q * n)-th smallest of its n values.

    ``histogram`` has one row per group and numeric value, with its ``count``; null values are
    ignored. Values are bucketed into narrow logarithmic bands. Cumulative band counts identify the
    band containing each quantile, and only those bands are sorted.
    """
    value = F.col(value_col).cast("double")
    band = F.signum(value).cast("int") * F.ceil(
        F.log2(F.abs(value) + 1) * _BANDS_PER_DOUBLING
    )
    banded = histogram.filter(value.isNotNull()).withColumn("band", band)

    def contains_quantile(quantile: Fraction) -> Column:
        target = F.col("total") * quantile.numerator
        lower_bound = (F.col("through") - F.col("count")) * quantile.denominator
        return (lower_bound < target) & (
            target <= F.col("through") * quantile.denominator
        )

    group_window = Window.partitionBy(*keys)
    quantile_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("through", F.sum("count").over(group_window.orderBy("band")))
        .withColumn("total", F.sum("count").over(group_window))
        .filter(reduce(or_, map(contains_quantile, quantiles.values())))
        .select(
            *keys, "band", "total", (F.col("through") - F.col("count")).alias("below")
        )
    )
    band_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        lookup(banded, quantile_bands, [*keys, "band"], match_nulls=True)
        .withColumn("through", F.col("below") + band_running_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(contains_quantile(q), F.col(value_col))).alias(name)
                for name, q in quantiles.items()
            )
        )
    )


def _sortable_struct(df: DataFrame, key: str, order_by: Sequence[str]) -> Column:
    return F.struct(
        *order_by, *(name for name in df.columns if name not in (key, *order_by))
    )
