"""Candidate filters for an exact set-similarity join (Xiao et al., WWW 2008).

No filter produces false negatives. With all sets in the same order of ascending word frequency:

* prefix: two similar sets share one of their first few words, so only those are bucketed;
* length and position: no overlap precedes the first shared word, which bounds the size of a
  matching set. This upper bound is the set's ``reach`` in that bucket;
* bitmap (Sandes et al., 2020): the Hamming distance between two parity bitmaps is a lower bound
  on the size of the sets' symmetric difference.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm import ragged
from retailmart.llm.buckets import SimilarityConfig
from retailmart.llm.kernels import flatten_list_array, to_list_array, map_cells
from retailmart.llm.rarity import frequency_class

SUMMARY_SCHEMA = "size int, unshared int, prefix array<long>, bitmap array<long>"

# A bucket key combines a word's frequency class with this many bits of its fingerprint.
_BUCKET_BITS = 32


def summarize_sets(
    words: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> list:
    """Compute the ``SUMMARY_SCHEMA`` columns for non-empty word sets.

    Each set must be sorted by its ``encode_frequency_order`` keys. Words that occur once in the
    corpus are counted in ``unshared`` but not bucketed.
    """
    numerator, denominator = similarity.ratio
    prefix_sizes = sizes * (denominator - numerator) // denominator + 1
    prefixes = words[
        ragged.concat_ranges(ragged.offsets(sizes)[:-1], prefix_sizes)
    ] >> (56 - _BUCKET_BITS)
    occurs_once = prefixes >> _BUCKET_BITS == 0
    n_singletons = ragged.segment_sums(occurs_once, prefix_sizes)

    # Bitmap width is a power-of-two number of 64-bit blocks, with at least one bit per set element.
    widths = 2 ** np.ceil(np.log2(np.maximum(sizes / 64, 1))).astype(np.int64)
    starts = 64 * ragged.offsets(widths)
    bit_idx = np.repeat(starts[:-1], sizes) + (
        words.view(np.int64) & np.repeat(64 * widths - 1, sizes)
    )
    parity = np.bincount(bit_idx, minlength=starts[-1]).astype(np.uint8) & 1
    bitmaps = to_list_array(np.packbits(parity).view(np.int64), widths)
    return [
        sizes,
        n_singletons,
        to_list_array(prefixes[~occurs_once], prefix_sizes - n_singletons),
        bitmaps,
    ]


def explode_prefix_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode set summaries into one row per ``item`` and prefix word."""
    numerator, denominator = similarity.ratio
    max_overlap = "CAST(size - unshared - position AS long)"
    max_match_size = F.expr(
        f"{max_overlap} * {numerator + denominator} DIV {numerator} - size"
    )
    return sets.select("*", F.posexplode("prefix").alias("position", "bucket")).select(
        "bucket", "item", "size", max_match_size.alias("reach"), "bitmap"
    )


def may_reach_bucket_size(min_size: int) -> Column:
    """Return whether a ``bucket``'s word is frequent enough to yield ``min_size`` members."""
    return F.shiftright("bucket", _BUCKET_BITS) >= int(frequency_class(min_size))


def find_candidate_groups(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the groups of ``items`` in each ``cell`` connected by pairs that pass the filters.

    If the input has an ``is_open`` column, pairs in which neither member is open are skipped.
    """

    def group_candidates(rows: pa.RecordBatch, cell_sizes: np.ndarray):
        root = _connect_candidates(rows, cell_sizes, similarity)
        group_sizes = np.bincount(root)
        grouped = np.flatnonzero(group_sizes[root] > 1)
        items = rows["item"].to_numpy()[grouped]
        return [
            to_list_array(
                items[np.lexsort((items, root[grouped]))], group_sizes[group_sizes > 1]
            )
        ]

    return map_cells(cells, group_candidates, "items array<long>", order=["size"])


def _connect_candidates(
    rows: pa.RecordBatch, cell_sizes: np.ndarray, similarity: SimilarityConfig
):
    numerator, denominator = similarity.ratio
    size = rows["size"].to_numpy().astype(np.int64)
    max_match_size = rows["reach"].to_numpy()
    is_open = np.ones(rows.num_rows, bool)
    if "is_open" in rows.schema.names:
        is_open = rows["is_open"].to_numpy(zero_copy_only=False)
    bitmaps, widths = flatten_list_array(rows["bitmap"])

    root = np.arange(rows.num_rows)
    cell = ragged.owners(cell_sizes) << 40
    n_candidates = np.maximum(
        np.searchsorted(cell + size, cell + max_match_size, "right") - root - 1, 0
    )
    for width in np.unique(widths[n_candidates > 0]):
        # XOR-folding a wider bitmap gives the same result as building it at this width.
        is_foldable = widths >= width
        blocks = (
            bitmaps[np.repeat(is_foldable, widths)].view(np.uint64).reshape(-1, width)
        )
        folded = np.bitwise_xor.reduceat(
            blocks, ragged.offsets(widths[is_foldable] // width)[:-1]
        )
        folded_idx = np.cumsum(is_foldable) - 1
        for left, right in ragged.iter_forward_pairs(
            n_candidates * (widths == width), widths
        ):
            is_candidate = (size[left] <= max_match_size[right]) & (
                is_open[left] | is_open[right]
            )
            is_candidate &= root[left] != root[right]
            left = left[is_candidate]
            right = right[is_candidate]
            hamming_dist = np.bitwise_count(
                folded[folded_idx[left]] ^ folded[folded_idx[right]]
            ).sum(axis=1)
            scaled_limit = (size[left] + size[right]) * (denominator - numerator)
            passes_filter = hamming_dist * (denominator + numerator) <= scaled_limit
            ragged.union_sets(root, left[passes_filter], right[passes_filter])
    return root
