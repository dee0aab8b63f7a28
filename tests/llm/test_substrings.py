"""Paragraph and substring deduplication, checked against a brute-force reference."""

import random

from retailmart.llm import minhash
from retailmart.llm.buckets import TilingStrategy
from retailmart.llm.substrings import find_duplicate_paragraphs, remove_repeated_text
from retailmart.workspace import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import assert_rows, configured, measure_shuffle_bytes

MIN_WORDS = 50
MIN_PARAGRAPH_WORDS = 5


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    passage = generate_text("passage", 90).split()
    paragraph = generate_text("p", 70)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{generate_text('lead', 30_000)} {long_text[-700:]}",
        "la " * 300,
        "la " * 60,
    ]
    for seed in range(60):
        # Insert overlapping excerpts of one passage, some below MIN_WORDS, with random line breaks.
        excerpt_words = passage[
            (start := rng.randrange(40)) : start + rng.randint(45, 58)
        ]
        excerpt = "".join(word + rng.choice("     \n") for word in excerpt_words)
        texts.append(
            f"{generate_text(seed, 40)} é {excerpt}{generate_text(-seed - 1, 40)}"
        )
    for seed in range(25):
        texts.append(
            f"{generate_text(f'x{seed}', 9)}\n{replace_random_words(paragraph, seed, seed % 3)}\nThe end"
        )
    texts += [generate_text(f"clean{seed}", 200) for seed in range(10)]
    rng.shuffle(texts)
    return list(
        enumerate(
            [*texts, f"{generate_text('twice', 55)}\n{generate_text('twice', 55)}"]
        )
    )


def compute_remaining_words(rows: list[tuple]) -> dict[int, list[str]]:
    paragraphs, removed, seen = [], set(), set()
    for doc_id, text in rows:
        start, words = 0, split_words(text)
        for line in (text or "").split("\n"):
            end = start + len(split_words(line))
            if end - start >= MIN_PARAGRAPH_WORDS:
                paragraphs.append(
                    (doc_id, range(start, end), corpora.get_shingles(line, 5))
                )
            start = end
        windows = [
            tuple(words[n : n + MIN_WORDS]) for n in range(len(words) - MIN_WORDS + 1)
        ]
        for start, window in enumerate(windows):
            if window in seen:
                removed.update((doc_id, n) for n in range(start, start + MIN_WORDS))
        seen.update(windows)
    representatives = corpora.find_connected_components(
        [shingles for *_, shingles in paragraphs], 0.8
    )
    for index, (doc_id, positions, _) in enumerate(paragraphs):
        if representatives[index] != index:
            removed.update((doc_id, n) for n in positions)
    return {
        doc_id: [
            word
            for n, word in enumerate(split_words(text))
            if (doc_id, n) not in removed
        ]
        for doc_id, text in rows
    }


def test_removes_only_later_copies_of_paragraphs_and_passages(spark):
    rows = make_edge_case_corpus()
    records = collect_records(
        remove_repeated_text(documents(spark, rows), tiling=TilingStrategy(items=5))
    )
    assert {
        row["doc_id"]: split_words(row["text"]) for row in records
    } == compute_remaining_words(rows)
    for row in records:
        original_text = dict(rows)[row["doc_id"]]
        removed_texts = [
            original_text[span["start"] : span["end"]] for span in row["removed_spans"]
        ]
        assert row["n_removed_words"] == len(split_words(original_text)) - len(
            split_words(row["text"])
        )
        assert row["n_removed_words"] == len(split_words(" ".join(removed_texts)))
        assert removed_texts or row["text"] == original_text
        assert corpora.keeps_clashing(row)


def test_removes_short_near_duplicate_paragraphs_and_preserves_headings(spark):
    lines = [generate_text(seed, 20) for seed in range(4)]
    note = generate_text("note", 5)
    # Append a word to each paragraph so that no long substring matches exactly.
    near_duplicates = [f"{line} indeed" for line in lines]
    texts = [
        "\n".join(["In short", *lines]),
        "\n".join(["In short", *near_duplicates]),
        note,
        note,
    ]
    result_df = remove_repeated_text(documents(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "text", "n_duplicate_paragraphs"),
        [(0, texts[0], 0), (1, "In short", 4), (2, note, 0), (3, "", 1)],
    )


def test_removal_preserves_line_breaks_and_handles_null_and_duplicate_ids(spark):
    rows = [
        *[(1, "x a b c y")] * 2,
        (2, "é a b c\n\nnext a b c"),
        (3, " a b c rest "),
        (4, "X A B C Y"),
        (None, "x a b c y"),
    ]
    result_df = remove_repeated_text(documents(spark, rows), min_words=3)
    assert_rows(
        result_df.select(
            "doc_id", "text", "n_duplicate_paragraphs", "removed_spans.start"
        ),
        [
            *[(1, "x a b c y", 0, [])] * 2,
            (2, "é\n\nnext", 0, [2, 14]),
            (3, "rest ", 0, [1]),
            (4, "", 1, [0]),
            (None, "x a b c y", 0, []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_text(documents(spark, [])), [])


def test_short_paragraphs_do_not_shuffle_all_lsh_bands_at_once(spark, monkeypatch):
    rows = [
        (n, "\n".join(generate_text(f"{n} {line}", 6) for line in range(50)))
        for n in range(200)
    ]
    shuffle_bytes, materialized_dfs = [], []

    def materialize_and_measure(df):
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark, lambda: materialized_dfs.append(materialize(df))
            )
        )
        return materialized_dfs[-1]

    monkeypatch.setattr(minhash, "store", materialize_and_measure)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        duplicates_df = find_duplicate_paragraphs(
            documents(spark, [*rows, (200, rows[0][1])])
        )
        assert_rows(
            duplicates_df.select("doc_id", "paragraph"),
            [(200, line) for line in range(50)],
        )
    assert 0 < max(shuffle_bytes) / (200 * 50) < 300
