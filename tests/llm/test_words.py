"""Tokenization and fingerprinting, checked against regular expressions and built-in sets."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from retailmart.llm import ragged
from retailmart.llm.words import WordSpans
from tests.llm.corpora import get_shingles, split_words

TEXT_STRATEGY = st.none() | st.text("aAb\0é😀 \n\t\r\x1c\xa0", max_size=40)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_fingerprints_match_iff_words_are_equal(texts):
    words = WordSpans(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split_words(text)]
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected_words, words.fingerprints.tolist(), strict=True))
    assert len(pairs) == len(set(expected_words)) == len(set(words.fingerprints))


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 6))
def test_shingle_and_line_counts_match_reference(texts, width):
    words = WordSpans(pa.array(texts, pa.string()), fold_case=True)
    _, sizes = ragged.segment_unique(*words.shingles(width))
    assert sizes.tolist() == [len(get_shingles(text, width)) for text in texts]
    words_per_line, lines_per_text = words.lines()
    expected_lines = [(text or "").split("\n") for text in texts]
    assert lines_per_text.tolist() == [len(lines) for lines in expected_lines]
    assert words_per_line.tolist() == [
        len(split_words(line)) for lines in expected_lines for line in lines
    ]


def test_long_word_fingerprint_depends_on_all_bytes_and_their_order():
    texts = ["a" * 9000 + "b", "a" * 9000 + "c", "aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa"]
    assert len(set(WordSpans(pa.array(texts)).fingerprints)) == 4


def test_segment_unique_sorts_values_differing_only_in_low_bits():
    values = np.array([3, 2, 3, 1, 1, 0], np.uint64)
    unique_values, sizes = ragged.segment_unique(values, np.array([3, 0, 0, 0, 3]))
    assert (unique_values.tolist(), sizes.tolist()) == ([2, 3, 0, 1], [2, 0, 0, 0, 2])
