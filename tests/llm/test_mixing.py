"""Tests for source mixing: target proportions, Poisson sampling and partition independence."""

import math
from collections import Counter

import pytest

from retailmart.llm.mixing import (
    MixtureConfig,
    mix_sources,
    get_mixed_documents,
    compute_sampling_rates,
)
from tests.llm.corpora import keeps_clashing, collect_records, with_conflicting_columns
from tests.support import assert_rows, create_df

SCHEMA = "doc_id long, text string, source string"
# Every document has a size of 10.
ROWS = [
    (doc_id, "123456789", source)
    for doc_id, source in enumerate(
        ["hot"] * 8100 + [None] * 900 + ["tiny"] + ["unwanted"] * 999
    )
]


def test_copy_counts_are_poisson_distributed_and_match_target_proportions(spark):
    config = MixtureConfig({"hot": 81, None: 27, "tiny": 92, "absent": 500}, epochs=2)
    sampled = collect_records(mix_sources(create_df(spark, SCHEMA, ROWS), config))
    rates = {row["source"]: row["rate"] for row in sampled}
    assert rates == pytest.approx({"hot": 1, None: 6 / 2, "tiny": 9200})
    source_counts = Counter(row["source"] for row in sampled)
    assert source_counts == pytest.approx(
        {"hot": 8100, None: 2700, "tiny": 9200}, rel=0.06
    )

    copy_counts = Counter(row["doc_id"] for row in sampled)
    assert {(row["doc_id"], row["copy"]) for row in sampled} == {
        (doc_id, copy) for doc_id, count in copy_counts.items() for copy in range(count)
    }
    for count in range(5):
        fraction = sum(copy_counts[doc_id] == count for doc_id in range(8100)) / 8100
        assert fraction == pytest.approx(
            math.exp(-1) / math.factorial(count), abs=0.015
        )
    # A contiguous slice of the shuffled output should also match the target proportions.
    assert sum(row["source"] == "tiny" for row in sampled[:2000]) == pytest.approx(
        920, rel=0.1
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = create_df(spark, SCHEMA, ROWS[8000:8200])
    baseline = collect_records(get_mixed_documents(df))
    assert collect_records(get_mixed_documents(df.repartition(5))) == baseline
    assert collect_records(get_mixed_documents(df, MixtureConfig(seed=1))) != baseline


def test_default_proportions_scale_with_square_root_of_source_size(spark):
    rates_df = compute_sampling_rates(create_df(spark, SCHEMA, ROWS[:9000]))
    assert_rows(rates_df, [("hot", 81_000, 0.75, 5 / 6), (None, 9000, 0.25, 2.5)])


def test_preserves_edge_case_rows_and_samples_duplicates_identically(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 500_000, "a"),
        *[(3, "same", "a")] * 2,
    ]
    config = MixtureConfig({"a": 500_012, None: 1}, epochs=15)
    sampled = collect_records(
        mix_sources(with_conflicting_columns(create_df(spark, SCHEMA, rows)), config)
    )
    assert {(row["doc_id"], row["text"], row["source"]) for row in sampled} == set(rows)
    assert set(
        Counter(row["copy"] for row in sampled if row["doc_id"] == 3).values()
    ) == {2}
    assert all(map(keeps_clashing, sampled))


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert_rows(mix_sources(create_df(spark, SCHEMA, [])), [])
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"a": -1})
