"""Tests for line-level deduplication against a brute-force pairwise reference."""

import random

import pytest

from retailmart.llm.buckets import TilingStrategy
from retailmart.llm.line_dedup import drop_similar_lines, remove_similar_lines
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
)
from tests.support import assert_equal_rows, assert_rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed_lines", "removed_lines"]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    # Cover line sizes near bitmap width boundaries, plus small-vocabulary lines that often match.
    sizes = (5, 10, 58, 64, 70, 128, 140, 3000)
    base_lines = [" ".join(f"w{size}_{n}" for n in range(size)) for size in sizes]
    lines = [
        generate_text(seed, rng.randint(3, 14), vocabulary=16) for seed in range(300)
    ]
    for i in range(300):
        words = rng.choice(base_lines if i < 40 else base_lines[:-1]).split()
        truncated = words[: len(words) - rng.randint(0, len(words) // 4)]
        lines.append(
            replace_random_words(
                " ".join(truncated), i, rng.randint(0, len(words) // 8)
            )
        )
    lines += ["All rights reserved."] * 200 + ["RESERVED. rights all all", "", "  "] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    return list(enumerate([*EDGE_CASE_TEXTS, *texts], -3))


def brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_index, line in enumerate(lines):
            words = corpora.get_shingles(line, 1)
            if any(corpora.is_similar(words, other, threshold) for other in seen):
                removed.append(line_index)
            seen.add(words)
        deduped_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results.append((doc_id, deduped_text, len(lines), len(removed), removed))
    return results


@pytest.mark.parametrize(
    "threshold, tiling", [(0.8, TilingStrategy()), (0.7, TilingStrategy(items=4))]
)
def test_line_dedup_matches_brute_force(spark, threshold, tiling):
    rows = make_edge_case_corpus()
    records = collect_records(
        remove_similar_lines(documents(spark, rows), threshold, tiling)
    )
    assert all(map(corpora.keeps_clashing, records))
    actual = [tuple(row[name] for name in RESULT_COLUMNS) for row in records]
    assert_equal_rows(actual, brute_force(rows, threshold))


def test_large_near_duplicate_cluster_keeps_first_line_and_outliers(spark):
    line = " ".join(f"w{i}" for i in range(20))
    rows = [
        (n, replace_random_words(line, n, 3 if n % 100 == 7 else 1))
        for n in range(1500)
    ]
    result_df = remove_similar_lines(
        documents(spark, rows), tiling=TilingStrategy(items=8)
    )
    assert_rows(result_df.select(RESULT_COLUMNS), brute_force(rows, 0.8))


def test_drops_emptied_documents_and_handles_null_and_duplicate_ids(spark):
    rows = [
        *[(1, "a b c d\nx y z")] * 2,
        (2, "a b c d e\n\nx y z q"),
        (2, "its own line\nZ Y X"),
        (3, "x y z\n \n"),
        (4, " "),
        (None, "x y z"),
    ]
    assert_rows(
        drop_similar_lines(documents(spark, rows)).select("doc_id", "text"),
        [*rows[:2], (2, "\nx y z q"), (2, "its own line"), (4, " "), (None, "x y z")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_similar_lines(documents(spark, [])), [])
