"""Batched whitespace tokenization, with 64-bit fingerprints of words and word n-grams.

Words are delimited by spaces and the control characters from tab to carriage return.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from retailmart.llm.ragged import (
    GOLDEN_GAMMA,
    mix64,
    offsets,
    concat_ranges,
    segment_sums,
)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class WordSpans:
    """Word and line boundaries in the concatenated bytes of a batch of texts."""

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        """Tokenize ``texts``, lowercasing ASCII letters if ``fold_case`` is set."""
        self.texts = to_utf8_bytes(texts)
        self.text_starts = offsets(
            np.array([len(text) + 1 for text in self.texts], np.int64)
        )
        # Pad the buffer so an 8-byte read from any position in a word stays in bounds.
        buffer = b"\n".join([*self.texts, b" " * 8])
        self._bytes = np.frombuffer(buffer.lower() if fold_case else buffer, np.uint8)
        is_space = (self._bytes == ord(" ")) | (
            self._bytes - ord("\t") <= ord("\r") - ord("\t")
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        )
        self.per_text = np.diff(np.searchsorted(self.starts, self.text_starts))

    def take(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        buffer = self._bytes.tobytes()
        starts = self.starts[indices]
        ends = self.ends[indices]
        return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count per line and the line count per text, splitting on line feeds."""
        line_ends = np.flatnonzero(self._bytes == ord("\n"))
        return (
            np.diff(np.searchsorted(self.starts, line_ends), prepend=0),
            np.diff(np.searchsorted(line_ends, self.text_starts)),
        )

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """One fingerprint per word, computed by hashing all its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            word_bytes = uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8))
            return mix64(word_bytes + remaining * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_word_indices] += segment_sums(tail_hashes, tail_chunk_counts).view(
            np.uint64
        )
        return hashes

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word window and the window count per text.

        Windows never cross text boundaries.
        """
        counts = np.maximum(self.per_text - width + 1, 0)
        return concat_ranges(offsets(self.per_text)[:-1], counts), counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all ``width``-word shingles and the shingle count per text.

        A text with fewer words yields one shingle, and a text without words yields none.
        """
        padded_sizes = np.where(self.per_text > 0, np.maximum(self.per_text, width), 0)
        bounds = offsets(padded_sizes)
        padded = np.zeros(bounds[-1], np.uint64)
        padded[concat_ranges(bounds[:-1], self.per_text)] = self.fingerprints
        counts = np.maximum(padded_sizes - width + 1, 0)
        return (
            reduce_sliding_windows(padded, width)[concat_ranges(bounds[:-1], counts)],
            counts,
        )


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * GOLDEN_GAMMA + second)


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable = _combine_hashes
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, by default to an order-sensitive hash."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
