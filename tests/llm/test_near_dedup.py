"""Tests for near-duplicate grouping against a brute-force pairwise reference."""

from collections import Counter

import numpy as np
import pytest

from retailmart.llm.buckets import SimilarityConfig, TilingStrategy
from retailmart.llm.minhash import LshBanding, compute_min_max_signatures
from retailmart.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
)
from tests.support import assert_rows


def make_numbered_words(prefix: str, num_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def make_edge_case_corpus() -> list[tuple]:
    base_text = generate_text("crowd", 160)
    long_text = generate_text("long", 120_000)
    edit_chain = [generate_text("chain", 100)]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60) for seed in range(30)),
        *(replace_random_words(base_text, i, i % 4 + 1) for i in range(90)),
        *[base_text] * 40,
        *edit_chain[::-1],
        *(
            long_text,
            replace_random_words(long_text, 0, 900),
            long_text[: len(long_text) // 2],
        ),
        # Pairs at and just below the threshold, sharing 85 and 84 of 100 shingles.
        *(
            make_numbered_words("at", 104),
            make_numbered_words("at", 89),
            make_numbered_words("below", 104),
            make_numbered_words("below", 88),
        ),
    ]
    rows = [(2**40 - 7 * i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[30],
        (rows[31][0], base_text),
        (None, base_text),
        (None, "alone"),
        (-5, edit_chain[7]),
    ]


@pytest.mark.parametrize(
    "tiling",
    [TilingStrategy(), TilingStrategy(items=3)],
    ids=["whole buckets", "tiles"],
)
def test_groups_match_connected_components_of_similarity_graph(spark, tiling):
    rows = make_edge_case_corpus()
    shingle_sets = [corpora.get_shingles(text, 5) for _, text in rows]
    labels = corpora.find_connected_components(shingle_sets, 0.85)
    expected = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        min_id = min(member_ids, default=None)
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id))
    assert_rows(
        find_near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(0.85), tiling
        ),
        expected,
    )


def test_comparisons_stay_linear_for_near_duplicates_and_near_misses(spark):
    cell_counts = []

    class CountingTiling(TilingStrategy):
        def cross_cells(self, members_df):
            cells_df = super().cross_cells(members_df)
            cell_counts.append(cells_df.count())
            return cells_df

    # Variants are exactly 85% similar to the original, less to each other; near misses are below 85%.
    original = make_numbered_words("w", 89)
    variants = [
        (n, f"{original} {make_numbered_words(f'v{n}_', 15)}") for n in range(1, 400)
    ]
    near_misses = [
        (n, f"{original} {make_numbered_words(f'q{n}_', 16)}") for n in range(400, 800)
    ]
    rows = [(0, original), *variants, *near_misses]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(0.85), CountingTiling(items=8)
    )
    expected = [(doc_id, 0 if doc_id < 400 else doc_id) for doc_id, _ in rows]
    assert_rows(groups_df.select("doc_id", "component_id"), expected)
    assert 0 < sum(cell_counts) < len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (4, text),
        (3, replace_random_words(text, 0, 1)),
        (5, other_text),
        (5, other_text),
    ]
    deduped = collect_records(
        drop_near_duplicates(documents(spark, [*rows, (6, None), (7, None)]))
    )
    assert Counter(row["doc_id"] for row in deduped) == {3: 1, 5: 1, 6: 1, 7: 1}
    assert all(map(corpora.keeps_clashing, deduped))


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_near_duplicate_groups(documents(spark, [])), [])


def test_min_max_signatures_give_unbiased_jaccard_estimates_with_reduced_variance():
    num_trials, num_permutations = 4000, 32
    hashes = np.random.default_rng(0).integers(0, 2**64, (num_trials, 4), np.uint64)
    flattened_sets = np.concatenate([hashes[:, :3], hashes[:, 1:]]).ravel()
    signatures = compute_min_max_signatures(
        flattened_sets, np.full(2 * num_trials, 3), num_permutations, seed=0
    )
    estimates = (signatures[:, :num_trials] == signatures[:, num_trials:]).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.9 * 0.5 * 0.5 / (2 * num_permutations)


def test_lsh_tuning_meets_target_false_negative_rate_or_raises():
    assert LshBanding.tuned(0.85, 1e-6, 384) == LshBanding(bands=44, rows=8)
    with pytest.raises(ValueError, match="cannot find"):
        LshBanding.tuned(0.1, 1e-6, 16)
