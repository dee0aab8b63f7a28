"""Row numbering and exact quantiles, checked against in-memory sorting."""

from collections import Counter
from fractions import Fraction
from math import ceil
from random import Random

from pyspark.sql import functions as F

from retailmart.operators.ranking import (
    exact_quantiles,
    top_k_per_group,
    with_global_row_number,
)
from tests.support import assert_rows, configured, create_df, get_physical_plan


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(0).sample(range(10_000), 500)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_global_row_number(
            create_df(spark, "value int", zip(values)), F.desc("value")
        )
    assert_rows(result_df, zip(sorted(values, reverse=True), range(1, 501)))


def test_quantiles_are_exact_across_distributions(spark):
    rng = Random(0)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * int(10 ** (12 * rng.random())) for _ in range(301)
        ],
        "narrow": [10**9 + rng.randrange(50) for _ in range(200)],
        "around zero": [-1, 0, 0, 1],
        None: [4],
    }
    probabilities = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    counts = [
        (name, *pair)
        for name, values in groups.items()
        for pair in Counter(values).items()
    ]
    counts.append(("wide", None, 9))
    histogram_df = create_df(spark, "name string, value bigint, count bigint", counts)
    expected = [
        (
            name,
            *(
                sorted(values)[ceil(q * len(values)) - 1]
                for q in probabilities.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(histogram_df, ["name"], "value", probabilities), expected
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 2
    )
    assert_rows(top_k_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
