"""Tests that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailmart.llm import kernels, tokens
from retailmart.llm.packing import assemble_sequences, pack_pieces
from retailmart.llm.packing_plan import (
    pack_best_fit_decreasing,
    build_linear_groups,
    build_packing_plan,
)
from retailmart.llm.queries import build_training_pieces
from retailmart.llm.tokens import tokenize_pieces
from retailmart.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|>e\u0301 \u0301x ΟΔΟΣ İ 123,45 don 't",
    "about ~ 5 x~ ~~ new",
    *("a " * num_words for num_words in (2046, 2047, 2048)),
    generate_text("long", 30_000),
    *(generate_text(i, 9 * i) for i in range(60)),
]
ROWS = [*enumerate(TEXTS), (4, TEXTS[4]), (None, "no id")]


def tokenizer_file(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_expected_pieces(filename: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    pieces = []
    for doc_id, text in ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            pieces.append((doc_id, start // 2048, start, len(piece), piece.tobytes()))
    return pieces


def count_sequences(plan) -> int:
    return sum(pattern.count for pattern in plan)


def test_whitespace_sensitive_tokenizer_encodes_full_text(spark):
    filename = "byte_bpe_50k.json"
    pieces_df = tokenize_pieces(
        documents(spark, ROWS), tokenizer_file(filename), 2048, end_id=0
    )
    assert_rows(pieces_df, compute_expected_pieces(filename))


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_WORD_SLOTS", 64)
    monkeypatch.setattr(tokens, "_ID_BYTES_REMEMBERED", 10_000)
    monkeypatch.setattr(kernels, "_TEXT_BYTES_AT_A_TIME", 1)
    pieces_df = build_training_pieces(documents(spark, ROWS)).drop("ids_crc32")
    assert_rows(pieces_df, compute_expected_pieces("word_bpe_49k.json"))


def test_pieces_are_recoverable_by_sequence_id_and_offset(spark):
    packed_df = materialize(
        pack_pieces(build_training_pieces(documents(spark, ROWS)), 2048)
    )
    expected = [
        (*piece, zlib.crc32(piece[-1]))
        for piece in compute_expected_pieces("word_bpe_49k.json")
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df))
    }
    for piece in collect_records(packed_df):
        token_bytes = sequences[piece["sequence_id"]]["ids"]
        assert token_bytes[4 * piece["offset"] :].startswith(piece["ids"])
    token_counts = [row["n_tokens"] for row in sequences.values()]
    assert (
        max(token_counts) <= 2048 and len(token_counts) <= sum(token_counts) / 2048 + 2
    )


def test_skewed_lengths_pack_without_gaps_and_zero_or_null_lengths_are_unassigned(
    spark,
):
    df = create_df(spark, "length int", [(3,)] * 2000 + [(4,)] * 1000 + [(0,), (None,)])
    packed = collect_records(pack_pieces(with_conflicting_columns(df), 10))
    assert all(map(keeps_clashing, packed))
    assert {row["length"] for row in packed if row["sequence_id"] is None} == {0, None}
    occupied_positions = [
        10 * row["sequence_id"] + row["offset"] + n
        for row in packed
        for n in range(row["length"] or 0)
    ]
    assert sorted(occupied_positions) == list(range(10_000))


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark):
    assert_rows(pack_pieces(build_training_pieces(documents(spark, [])), 2048), [])
    with pytest.raises(ValueError, match="1 pieces are longer than 10"):
        pack_pieces(create_df(spark, "length long", [(10,), (2**40,)]), 10)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**10)), st.integers(1, 40))
def test_packing_plan_assigns_every_piece_exactly_once(histogram, num_groups):
    assigned = Counter()
    for pattern in build_packing_plan(histogram, 64, num_groups, 1 / 16):
        assert (
            0
            <= pattern.room
            == 64 - sum(length * num_pieces for length, num_pieces in pattern.contents)
            < 64
        )
        for length, num_pieces in pattern.contents:
            assigned[length] += num_pieces * pattern.count
    assert assigned == histogram


def test_packing_plan_beats_best_fit_decreasing_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 100)) == 1100
    assert count_sequences(build_packing_plan(histogram, 100, 256, 1 / 16)) == 900


def test_padding_overhead_is_under_one_percent_for_large_corpus():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6.2, 0.9)) + 1, 2048) for _ in range(200_000)]
    plan = build_packing_plan(Counter(lengths), 2048, 256, 1 / 16)
    assert count_sequences(plan) < 1.01 * sum(lengths) / 2048


def test_linear_groups_have_equal_piece_counts():
    counts = {5: 1, 6: 1, 7: 2, 8: 1, 9: 1}
    assert build_linear_groups(sorted(counts), counts, 3) == [[5, 6], [7], [8, 9]]


def test_assembled_sequences_are_not_ordered_by_piece_length(spark):
    rows = [
        (n, length, bytes(4 * length))
        for n, length in enumerate([8] * 800 + [4] * 1600)
    ]
    packed_df = pack_pieces(
        create_df(spark, "doc_id long, length long, ids binary", rows), capacity=8
    )
    is_single_doc = [
        len(row["doc_ids"]) == 1 for row in assemble_sequences(packed_df).collect()
    ]
    assert len(is_single_doc) == 1600
    assert all(
        30 <= sum(is_single_doc[start : start + 100]) <= 70
        for start in range(0, 1600, 100)
    )
