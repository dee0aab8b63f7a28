"""Approximate corpus word frequencies using a fixed-size hash table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailmart.llm.kernels import map_batches, iter_text_batches
from retailmart.llm.words import WordSpans

_ROWS, _COLUMNS = 1024, 4096
_CLASSES_PER_DOUBLING = 6


def frequency_class(count: np.ndarray | int) -> np.ndarray:
    """Quantize a count to a log-scale class from 0 to 255. Only counts of 0 and 1 map to class 0."""
    classes = np.ceil(_CLASSES_PER_DOUBLING * np.log2(np.maximum(count, 1)))
    return np.minimum(classes, 255).astype(np.uint8)


def count_words(documents: DataFrame) -> np.ndarray:
    """Count all words into a 4 MB table of frequency classes for ``encode_frequency_order``.

    Words that hash to the same slot share a count, so frequencies are never underestimated.
    """
    partial_counts = map_batches(
        documents.select("text"), _count_word_batches, "row int, counts binary"
    )
    row_classes = map_batches(
        partial_counts.repartition("row"), _add_up, "row int, classes binary"
    )
    frequency_table = np.zeros((_ROWS, _COLUMNS), np.uint8)
    for row, classes in row_classes.collect():
        frequency_table[row] = np.frombuffer(classes, np.uint8)
    return frequency_table.ravel()


def encode_frequency_order(
    fingerprints: np.ndarray, frequency_table: np.ndarray
) -> np.ndarray:
    """Put each word's frequency class in its fingerprint's top byte, so rare words sort first."""
    return (
        frequency_table[_slots(fingerprints)].astype(np.uint64) << 56
        | fingerprints >> 8
    )


def _slots(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints & (_ROWS * _COLUMNS - 1)).view(np.int64)


def _count_word_batches(batches: Iterator[pa.RecordBatch]):
    counts = np.zeros((_ROWS, _COLUMNS), np.uint32)
    for batch in iter_text_batches(batches):
        words = WordSpans(batch["text"], fold_case=True)
        np.add.at(counts.ravel(), _slots(words.fingerprints), np.uint32(1))
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield nonzero_rows, [counts[row].tobytes() for row in nonzero_rows]


def _add_up(batches: Iterator[pa.RecordBatch]):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, counts in zip(batch["row"].to_pylist(), batch["counts"]):
            partial_counts = np.frombuffer(counts.as_buffer(), np.uint32)
            totals[row] = totals.get(row, 0) + partial_counts.astype(np.int64)
    yield list(totals), [frequency_class(total).tobytes() for total in totals.values()]
