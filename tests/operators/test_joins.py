"""Lookup joins with skewed keys, and range expansion."""

import pytest
from pyspark.sql import functions as F

from retailmart.operators.joins import explode_range, lookup
from tests.support import (
    assert_rows,
    configured,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    df = create_df(spark, "key int, a int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    lookup_df = create_df(spark, "key int, b int", [(1, 7), (1, 8), (3, 9), (None, 0)])
    assert_rows(
        lookup(df, lookup_df, "key", how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    df = (
        spark.range(60_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "x")
    )
    counts_df = df.groupBy("key").count()
    result_df = (
        lookup(df, counts_df, "key")
        .groupBy("key")
        .agg(F.max(F.col("x") % F.col("count")))
    )
    with configured(spark, LARGE_JOIN_CONF):
        assert len(result_df.collect()) == 500
        assert "skew=true" in get_physical_plan(result_df)


def test_explode_range_handles_empty_short_and_long_ranges(spark):
    bounds = [(3, 2), (5, 5), (-1, 9000)]
    df = create_df(spark, "first bigint, last bigint", bounds)
    expected = [
        (first, last, n) for first, last in bounds for n in range(first, last + 1)
    ]
    assert_rows(explode_range(df, "n", F.col("first"), F.col("last")), expected)
