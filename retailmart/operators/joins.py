"""Join, union and repartitioning helpers shared by the other operators and the jobs."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE_CHUNK_SIZE = 4096


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a ``table`` with few rows per key.

    Spark broadcasts the table if its runtime size allows. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A table just aggregated on the key breaks
    the first condition, and a subsequent aggregation breaks the second. Null-safe equality
    partitions on derived expressions that neither shares, so skew join handling always applies.

    ``how`` is inner, left, left_semi or left_anti; ``where`` is an additional join condition.
    """
    keys = [on] if isinstance(on, str) else on
    if not match_nulls:
        table = filter_not_null(table, *keys)
    key_aliases = {key: f"_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    condition = reduce(
        and_, key_conditions if where is None else [*key_conditions, where]
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down."""
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def prune_by_key_ranges(
    rows: DataFrame, target_keys: DataFrame, key: str, num_ranges: int = 1
) -> DataFrame:
    """Keep the rows whose key is null or falls in one of the ranges covering ``target_keys``.

    Unlike a join, this filter is pushed down to the scan, which skips files and pages outside the
    ranges if the data is sorted by the key. Keys may be numbers, strings or dates.
    """
    keys = filter_not_null(target_keys, key).select(key)
    groups = keys.groupBy()
    if num_ranges > 1:
        groups = keys.repartitionByRange(num_ranges, key).groupBy(
            F.spark_partition_id()
        )
    # Collect the bounds as strings, because Python's date range is narrower than Spark's.
    bounds = groups.agg(
        F.array(F.min(key), F.max(key)).cast("array<string>").alias("ends")
    )
    key_type = keys.schema[key].dataType
    range_filters = (
        F.col(key).between(*(F.lit(bound).cast(key_type) for bound in row.ends))
        for row in bounds.collect()
    )
    return rows.filter(reduce(or_, range_filters, F.col(key).isNull()))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, fill_missing), dfs)


def explode_range(
    rows: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row per number in [``start``, ``end``], splitting long ranges across tasks."""
    chunk_starts = F.sequence(start, end, F.lit(_RANGE_CHUNK_SIZE))
    chunks = rows.filter(start <= end).withColumn(output_col, F.explode(chunk_starts))
    numbers = F.sequence(
        output_col, F.least(F.col(output_col) + _RANGE_CHUNK_SIZE - 1, end)
    )
    return chunks.repartition(_default_parallelism(rows)).withColumn(
        output_col, F.explode(numbers)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores. Use before expensive per-row work."""
    return (
        df
        if df.rdd.getNumPartitions() >= _default_parallelism(df)
        else df.repartition(_default_parallelism(df))
    )


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
