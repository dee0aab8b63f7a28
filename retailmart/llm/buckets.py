"""Exact similarity comparison of items that share a bucket, for buckets of any size.

Each bucket is split into tiles of bounded size. A task compares the full shingle sets of the items
in one or two tiles, called a *cell*. It emits at most one edge per item rather than all pairs.

Comparing within tiles resolves nearly all of a large near-duplicate cluster in linear time. Only
unresolved (open) items are then compared with the other tiles, so that no edge is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm import ragged
from retailmart.llm.kernels import map_batches, map_cells, iter_text_batches
from retailmart.llm.words import WordSpans
from retailmart.operators.joins import lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their word shingles reaches ``threshold``.

    Only the letters A to Z are lowercased. Shingles are compared by 64-bit fingerprints.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


@dataclass(frozen=True)
class TilingStrategy:
    """Splits buckets into tiles of up to roughly ``items`` items and ``shingles`` total shingles.

    Methods operate on bucket members: rows of ``bucket``, ``item`` and the item's ``size``.
    """

    items: int = 1024
    shingles: int = 250_000

    def tiles(self, condition: Column | None = None) -> Column:
        """Aggregate a bucket's members, optionally filtered by ``condition``, to a tile count."""
        size = F.col("size") if condition is None else F.when(condition, F.col("size"))
        return F.ceil(
            F.greatest(F.count(size) / self.items, F.sum(size) / self.shingles)
        )

    @staticmethod
    def tile(n_tiles: Column) -> Column:
        """Hash a member to a tile. Salting by bucket lets edges connect items across tiles."""
        return F.pmod(F.xxhash64("bucket", "item"), n_tiles)

    def own_cells(self, members: DataFrame) -> DataFrame:
        """Assign each member its tile's ``cell``. Requires the bucket's tile count in ``tiles``."""
        return members.withColumn(
            "cell", F.xxhash64("bucket", self.tile(F.col("tiles")))
        )

    def cross_cells(self, members: DataFrame) -> DataFrame:
        """Replicate members so each ``is_open`` one shares a ``cell`` with all in its bucket."""
        is_open = F.col("is_open")
        open_tiles = F.col("open_tiles")
        tile_counts = members.groupBy("bucket").agg(
            self.tiles(is_open).alias("open_tiles"),
            self.tiles(~is_open).alias("settled_tiles"),
        )
        settled_tile = open_tiles + self.tile(F.col("settled_tiles"))
        tile_id = F.when(is_open, self.tile(open_tiles)).otherwise(settled_tile)
        n_paired_tiles = F.when(is_open, open_tiles + F.col("settled_tiles")).otherwise(
            open_tiles
        )
        cell = F.xxhash64(
            "bucket", F.least(tile_id, "other"), F.greatest(tile_id, "other")
        )
        return (
            lookup(members, tile_counts.filter(open_tiles > 0), "bucket")
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)))
            .select(*members.columns, cell.alias("cell"))
        )


def filter_candidate_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members (``item``, ``size``) that could match another, and add an ``is_hub`` flag.

    A shingle unique to one member cannot contribute to any overlap, so members with too many of
    those are pruned. A hub shares enough shingles to match a set of its own size. The smaller set
    of a similar pair always does, so every edge has a hub at one end. Counting takes linear time.
    """

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]):
        for rows in iter_text_batches(batches):
            hashes, sizes = _build_shingle_sets(rows, similarity)
            shingles, first_indices, doc_freqs = np.unique(
                hashes, return_index=True, return_counts=True
            )
            yield shingles, np.repeat(rows["item"].to_numpy(), sizes)[
                first_indices
            ], doc_freqs

    member_texts = texts.join(members, "item", "left_semi")
    unshared_counts = (
        map_batches(
            member_texts, count_doc_frequencies, "shingle long, item long, holders long"
        )
        .groupBy("shingle")
        .agg(F.min("item").alias("item"), F.sum("holders").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("item")
        .agg(F.count("*").alias("unshared"))
    )
    numerator, denominator = similarity.ratio
    size = F.col("size")
    n_shared = size - F.coalesce("unshared", F.lit(0))
    is_hub = n_shared * denominator >= numerator * (2 * size - n_shared)
    return (
        members.join(unshared_counts, "item", "left")
        .filter(n_shared * denominator >= numerator * size)
        .select(*members.columns, is_hub.alias("is_hub"))
    )


def find_spanning_edges(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting the labels of all similar items in each group.

    ``groups`` has sorted arrays of ``items``; ``texts`` has ``item``, ``text`` and ``label``.
    """
    kernel = partial(_build_spanning_forest, similarity=similarity)
    return map_cells(_join_texts(groups, texts), kernel, "node long, other long")


def find_later_duplicates(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return every ``item`` that is similar to an earlier one in its group, ordered by ``place``.

    ``groups`` has sorted arrays of ``items``; ``texts`` has ``item``, ``text`` and ``place``.
    """
    kernel = partial(_find_items_with_earlier_match, similarity=similarity)
    return map_cells(_join_texts(groups, texts), kernel, "item long", order=["place"])


def _join_texts(groups: DataFrame, texts: DataFrame) -> DataFrame:
    # Small sets of near-duplicates collide in most of their buckets, so compare each group once.
    groups = groups.select(F.array_distinct("items").alias("items")).filter(
        F.size("items") > 1
    )
    members = groups.distinct().withColumn("cell", F.xxhash64("items"))
    return members.select("cell", F.explode("items").alias("item")).join(texts, "item")


def _build_spanning_forest(
    rows: pa.RecordBatch, cell_sizes: np.ndarray, similarity: SimilarityConfig
):
    labels, node_ids = np.unique(rows["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))

    def are_disconnected(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return roots[node_ids[left]] != roots[node_ids[right]]

    for left, right in _iter_similar_pairs(
        rows, cell_sizes, similarity, are_disconnected
    ):
        ragged.union_sets(roots, node_ids[left], node_ids[right])
    has_parent = roots != np.arange(len(labels))
    return labels[has_parent], labels[roots[has_parent]]


def _find_items_with_earlier_match(
    rows: pa.RecordBatch, cell_sizes: np.ndarray, similarity: SimilarityConfig
):
    matched = np.zeros(rows.num_rows, bool)
    for _, later in _iter_similar_pairs(
        rows, cell_sizes, similarity, lambda _, right: ~matched[right]
    ):
        matched[later] = True
    return [rows["item"].filter(matched)]


def _iter_similar_pairs(
    rows: pa.RecordBatch,
    cell_sizes: np.ndarray,
    similarity: SimilarityConfig,
    pair_filter: Callable,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar (earlier, later) row indices per cell that pass ``pair_filter``."""
    shingle_sets = [
        _build_shingle_sets(batch, similarity) for batch in iter_text_batches([rows])
    ]
    hashes, sizes = map(np.concatenate, zip(*shingle_sets))
    cell_ids = ragged.owners(cell_sizes)
    bitsets, widths = _build_shared_bitsets(hashes, sizes, cell_ids)
    starts = ragged.offsets(widths)
    n_later_rows = np.cumsum(cell_sizes)[cell_ids] - np.arange(len(cell_ids)) - 1
    numerator, denominator = similarity.ratio
    for left, right in ragged.iter_forward_pairs(n_later_rows, widths):
        mask = pair_filter(left, right)
        left, right = left[mask], right[mask]
        width = widths[left]
        intersection = (
            bitsets[ragged.concat_ranges(starts[left], width)]
            & bitsets[ragged.concat_ranges(starts[right], width)]
        )
        overlap = ragged.segment_sums(np.bitwise_count(intersection), width)
        is_similar = overlap * denominator >= numerator * (
            sizes[left] + sizes[right] - overlap
        )
        yield left[is_similar], right[is_similar]


def _build_shingle_sets(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans(rows["text"], fold_case=True)
    return ragged.segment_unique(*words.shingles(similarity.shingle_words))


def _build_shared_bitsets(hashes: np.ndarray, sizes: np.ndarray, cell_ids: np.ndarray):
    """Encode each set as 64-bit words, one bit per hash shared by two or more sets in its cell."""
    row_ids = ragged.owners(sizes)
    hash_cells = cell_ids[row_ids]
    order = ragged.segment_argsort(hashes, hash_cells)
    is_first = ragged.run_start_mask(hashes[order], hash_cells)
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_ids = row_ids[order][is_shared]
    hash_cells = hash_cells[is_shared]
    is_first = is_first[is_shared]

    bits_per_cell = np.bincount(hash_cells[is_first], minlength=cell_ids[-1] + 1)
    bit_index = np.cumsum(is_first) - 1 - ragged.offsets(bits_per_cell)[hash_cells]
    widths = bits_per_cell[cell_ids] // 64 + 1
    starts = ragged.offsets(widths)
    bitsets = np.zeros(starts[-1], np.uint64)
    np.add.at(
        bitsets,
        starts[row_ids] + bit_index // 64,
        np.uint64(1) << (bit_index % 64).astype(np.uint64),
    )
    return bitsets, widths
