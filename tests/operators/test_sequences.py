"""Previous-row (lag) lookups with hot keys, and span merging."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from retailmart.operators.sequences import (
    detect_hot_keys,
    merge_spans,
    with_previous_row,
)
from tests.support import assert_rows, create_df


@pytest.mark.parametrize("hot", [[], ["a"], ["a", "b", "c"]])
def test_previous_row_is_independent_of_hot_key_selection(spark, hot):
    times = {"a": sorted(Random(0).sample(range(1000), 200)), "b": [5, 500], "c": [7]}
    df = create_df(
        spark, "key string, time int", [(key, t) for key in times for t in times[key]]
    )
    time_buckets = [F.floor(F.col("time") / 100), F.floor(F.col("time") / 10)]
    result_df = with_previous_row(df, "key", ["time"], hot, time_buckets)
    expected = [
        (key, *pair) for key, ts in times.items() for pair in zip(ts, [None, *ts])
    ]
    assert_rows(
        result_df.select("key", "time", F.col("previous.time").alias("before")),
        expected,
    )


def test_detects_hot_key_by_sampling(spark):
    df = spark.range(90_000).select(F.least("id", F.lit(60_000)).alias("key"))
    assert detect_hot_keys(df, "key", hot_rows=10_000) == [60_000]


def test_merges_spans_within_max_gap_including_nested_spans(spark):
    def make_spans(*rows):
        start = datetime(2025, 1, 1)
        return [
            ("a", start + timedelta(0, s), start + timedelta(0, e), n)
            for s, e, n in rows
        ]

    schema = "key string, started_at timestamp, ended_at timestamp, n bigint"
    input_spans = make_spans(
        (0, 100, 1), (5, 6, 1), (110, 110, 1), (121, 130, 1), (121, 130, 1)
    )
    merged_df = merge_spans(
        create_df(spark, schema, input_spans), ["key"], max_gap_seconds=10
    )
    assert_rows(merged_df, make_spans((0, 110, 3), (121, 130, 2)))
