"""Find word sequences that appear verbatim in an earlier document, at any offset.

Exploding every window in a corpus would produce one row per word. Instead, windows are keyed by
their MinHash (the minimum shingle fingerprint), called the *anchor*. Identical windows have the
same anchor and adjacent windows usually share one, so each document has few anchors. Windows are
only exploded for anchors whose content differs between documents, as at passage boundaries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm import ragged
from retailmart.llm.frames import store
from retailmart.llm.kernels import (
    flatten_list_array,
    to_list_array,
    map_batches,
    iter_text_batches,
)
from retailmart.llm.words import WordSpans, reduce_sliding_windows
from retailmart.operators.joins import lookup


class WordWindows:
    """Sliding windows of ``width`` words over a batch of texts, with fingerprints and anchors."""

    def __init__(self, words: WordSpans, width: int) -> None:
        self.starts, self.per_text = words.window_starts(width)
        self.text = ragged.owners(self.per_text)
        shingle_size = max(1, width * 2 // 5)
        shingles = reduce_sliding_windows(words.fingerprints, shingle_size)
        self.anchors = reduce_sliding_windows(
            shingles, width - shingle_size + 1, np.minimum
        )[self.starts]
        self.fingerprints = reduce_sliding_windows(words.fingerprints, width)[
            self.starts
        ]

    def listed(self, values: np.ndarray, lookup_lists: pa.ListArray) -> np.ndarray:
        """Return a mask of the windows whose value is in the lookup list for their text."""
        lookup_values, sizes = flatten_list_array(lookup_lists)
        lookup_keys = lookup_values.view(np.uint64) + ragged.owners(sizes).view(
            np.uint64
        )
        is_match = pc.is_in(
            pa.array(values + self.text.view(np.uint64)), pa.array(lookup_keys)
        )
        return is_match.to_numpy(zero_copy_only=False)

    def repeated(
        self, seen_anchors: pa.ListArray, novel_windows: pa.ListArray
    ) -> np.ndarray:
        """Return the start word indices of the windows reported by ``find_repeated_windows``."""
        is_repeat = self.listed(self.anchors, seen_anchors) & ~self.listed(
            self.fingerprints, novel_windows
        )
        return self.starts[is_repeat]


def find_repeated_windows(documents: DataFrame, width: int) -> DataFrame:
    """Find each document's windows of ``width`` words that also occur under a smaller ``doc_id``.

    A window is repeated if its anchor is in ``borrowed`` (anchors seen in an earlier document) and
    its fingerprint is not in ``novel`` (windows of those anchors that first occur in this one).
    """
    texts = documents.select("doc_id", "text")
    schema = "doc_id long, anchor array<long>, content array<long>"
    occurrences = store(
        map_batches(texts, partial(_extract_anchors, width=width), schema)
    ).select("doc_id", F.inline(F.arrays_zip("anchor", "content")))
    anchor_stats = occurrences.groupBy("anchor").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        (F.min("content") != F.max("content")).alias("is_disputed"),
    )
    shared_anchors = anchor_stats.filter(F.col("first") < F.col("last"))
    seen_earlier = F.col("doc_id") > F.col("first")
    anchors_by_doc = store(
        lookup(occurrences, shared_anchors, "anchor")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(seen_earlier, F.col("anchor"))).alias("borrowed"),
            F.collect_set(F.when(F.col("is_disputed"), F.col("anchor"))).alias(
                "disputed"
            ),
        )
    )

    conflicting_windows = map_batches(
        lookup(texts, anchors_by_doc.filter(F.size("disputed") > 0), "doc_id"),
        partial(_extract_conflicting_windows, width=width),
        "doc_id long, anchor long, window long, is_borrowed boolean",
    )
    novel_windows = (
        conflicting_windows.groupBy("anchor", "window")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.bool_and("is_borrowed").alias("is_borrowed"),
        )
        .filter("is_borrowed")
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("novel"))
    )
    seen_anchors = anchors_by_doc.filter(F.size("borrowed") > 0).select(
        "doc_id", "borrowed"
    )
    return seen_anchors.join(novel_windows, "doc_id", "left")


def _extract_anchors(batches: Iterator[pa.RecordBatch], width: int):
    """Yield each text's anchors, with a checksum (``content``) of each anchor's windows."""
    for batch in iter_text_batches(batches):
        windows = WordWindows(WordSpans(batch["text"]), width)
        is_run_start = ragged.run_start_mask(windows.anchors, windows.text)
        checksums = np.add.reduceat(windows.fingerprints, np.flatnonzero(is_run_start))
        n_anchors = ragged.segment_sums(is_run_start, windows.per_text)
        yield batch["doc_id"], to_list_array(
            windows.anchors[is_run_start], n_anchors
        ), to_list_array(checksums, n_anchors)


def _extract_conflicting_windows(batches: Iterator[pa.RecordBatch], width: int):
    for batch in iter_text_batches(batches):
        windows = WordWindows(WordSpans(batch["text"]), width)
        has_conflict = windows.listed(windows.anchors, batch["disputed"])
        yield (
            batch["doc_id"].take(windows.text[has_conflict]),
            windows.anchors[has_conflict],
            windows.fingerprints[has_conflict],
            windows.listed(windows.anchors, batch["borrowed"])[has_conflict],
        )
