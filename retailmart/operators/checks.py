"""Data quality checks. Each ``find_*`` check returns its failing rows, so an empty result passes."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from retailmart.functions.times import instant, seconds_between
from retailmart.operators.joins import filter_not_null, lookup, union_all


def find_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a null key."""
    return df.filter(F.col(key).isNull())


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``key_value`` that occurs more than once, with its ``occurrences``."""
    groups = filter_not_null(df, key).groupBy(F.col(key).alias("key_value"))
    return groups.agg(F.count("*").alias("occurrences")).filter(
        F.col("occurrences") > 1
    )


def find_orphan_rows(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in ``parent_df``."""
    return lookup(
        filter_not_null(df, key), parent_df.select(key).distinct(), key, "left_anti"
    )


def find_negative_values(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is negative."""
    return df.filter(F.col(column) < 0)


def build_check_report(failures_by_check: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check: ``check_name``, ``failures`` count and ``status`` (pass or fail)."""
    counts = (
        union_all(
            df.select(F.lit(name).alias("failed"))
            for name, df in failures_by_check.items()
        )
        .agg(
            *(
                F.count_if(F.col("failed") == name).alias(name)
                for name in failures_by_check
            )
        )
        .unpivot([], None, "check_name", "failures")
    )
    return counts.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def check_freshness(
    df: DataFrame,
    column: str,
    check_times: Sequence[datetime],
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return the age of the latest timestamp at each check time, with a pass, warn or error status.

    An age equal to a threshold does not breach it. A table with no timestamps gets status error.
    """
    age = F.col("age_seconds")
    status = (
        F.when(age.isNull() | (age > error_after.total_seconds()), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return (
        df.agg(F.max(column).alias("last_updated_at"))
        .select(
            F.explode(F.array(*map(instant, check_times))).alias("as_of"),
            "last_updated_at",
        )
        .withColumn("age_seconds", seconds_between("last_updated_at", "as_of"))
        .withColumn("status", status)
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, blank, distinct and most-frequent-value counts for each table column.

    Each table is scanned once, regardless of how many columns it has.
    """
    unpivoted = union_all(_unpivot_values(name, df) for name, df in tables.items())
    value, row_count = F.col("value"), F.col("rows")
    return (
        unpivoted.groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )


def _unpivot_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot values as strings, adding a zero-count null per column so empty tables still appear."""
    # Local time repeats an hour when DST ends, so compare timestamps as epoch microseconds.
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    values = df.withColumns({name: F.unix_micros(name) for name in timestamp_cols})
    string_values = values.select(
        *(F.col(name).cast(StringType()) for name in df.columns)
    )
    placeholder_row = df.sparkSession.range(1, numPartitions=1).toDF("rows")
    return (
        string_values.withColumn("rows", F.lit(1))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot("rows", df.columns, "column_name", "value")
        .withColumn("table_name", F.lit(table_name))
    )
