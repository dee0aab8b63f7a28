"""Cluster similar texts with min-max hashing and LSH, verifying each edge on full shingle sets.

Min-max hashing (Ji et al., ICDM 2013) keeps both the minimum and the maximum shingle under each
random permutation. Each matches between two sets with probability equal to their Jaccard similarity,
so a signature needs half as many permutations, and its estimate has a slightly lower variance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.buckets import (
    SimilarityConfig,
    TilingStrategy,
    find_spanning_edges,
    filter_candidate_members,
)
from retailmart.llm.frames import store, materialize_with_ids
from retailmart.llm.kernels import to_list_array, make_text_udf
from retailmart.llm.ragged import GOLDEN_GAMMA, mix64, offsets, segment_unique
from retailmart.llm.words import WordSpans
from retailmart.operators.graph import find_connected_components
from retailmart.operators.joins import lookup, union_all

# The bucket keys of short texts are larger than the texts, so shuffle them in this many batches.
_BAND_BATCHES = 3


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Texts are candidates if all ``rows`` values match in any of the ``bands``."""

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, threshold: float, max_false_negative_rate: float, max_values: int
    ) -> LshBanding:
        """Return the most selective banding that meets ``max_false_negative_rate`` for pairs at
        the threshold, using at most ``max_values`` signature values."""
        for rows in range(max_values, 0, -1):
            for bands in range(2, max_values // rows + 1):
                if cls(bands, rows).miss_chance(threshold) <= max_false_negative_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_values} values cannot find pairs of similarity {threshold}"
        )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in no band."""
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys for each non-empty set."""
        num_values = self.bands * self.rows
        # All minima precede all maxima, so no band holds both the min and max of one permutation.
        signatures = compute_min_max_signatures(
            shingles, sizes, (num_values + 1) // 2, self.seed
        )[:num_values]
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        for row in signatures.reshape(self.bands, self.rows, len(sizes)).swapaxes(0, 1):
            keys = mix64(keys + row)
        return keys.T


def compute_min_max_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_permutations: int, seed: int
) -> np.ndarray:
    """Return one signature column per non-empty set: per-permutation minima, then maxima."""
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        np.random.default_rng(seed).integers(0, 2**32, num_permutations, np.uint32) | 1
    )
    values = shingles.astype(np.uint32)
    starts = offsets(sizes)[:-1]
    signatures = np.empty((2 * num_permutations, len(sizes)), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=signatures[i])
        np.maximum.reduceat(permuted, starts, out=signatures[num_permutations + i])
    return signatures


def cluster_texts(
    rows: DataFrame,
    similarity: SimilarityConfig,
    banding: LshBanding,
    tiling: TilingStrategy,
    min_words: int = 1,
) -> DataFrame:
    """Compute ``n_shingles`` and a ``cluster`` id for each (``key``, ``text``) row.

    A cluster is a connected component of similar texts. A text with fewer than ``min_words`` words
    is treated as having no shingles and forms a singleton cluster. Exact duplicates are collapsed
    into one item before the search.
    """
    rows = rows.select("key", "text", F.unhex(F.md5("text")).alias("digest"))
    kernel = partial(
        _compute_band_keys, similarity=similarity, banding=banding, min_words=min_words
    )
    signature = make_text_udf(kernel, "size long, buckets array<long>")("text")
    signatures = materialize_with_ids(
        rows.withColumn("signed", signature).select("key", "digest", "signed.*"),
        "serial",
    )
    items = store(
        signatures.filter(F.col("size") > 0)
        .groupBy("digest", "size", "buckets")
        .agg(F.min("serial").alias("item"))
    )

    members = _find_shared_buckets(items, banding, tiling)
    candidates = signatures.withColumnRenamed("serial", "item").join(
        members, "item", "left_semi"
    )
    texts = store(
        rows.join(candidates, ["digest", "key"])
        .select("item", "text")
        .dropDuplicates(["item"])
    )

    labels = _label_items(members, texts, similarity, tiling)
    clusters = items.join(labels, "item", "left").select("digest", "item", "label")
    return store(
        lookup(signatures, clusters, "digest", "left").select(
            "key",
            F.col("size").alias("n_shingles"),
            F.coalesce("label", "item", "serial").alias("cluster"),
        )
    )


def _compute_band_keys(
    texts: pa.Array, similarity: SimilarityConfig, banding: LshBanding, min_words: int
):
    words = WordSpans(texts, fold_case=True)
    shingles, counts = words.shingles(similarity.shingle_words)
    eligible = words.per_text >= max(min_words, 1)
    shingles, sizes = segment_unique(
        shingles[np.repeat(eligible, counts)], counts * eligible
    )
    keys = banding.keys(shingles, sizes[eligible])
    return sizes, to_list_array(keys.ravel(), eligible * banding.bands)


def _find_shared_buckets(
    items: DataFrame, banding: LshBanding, tiling: TilingStrategy
) -> DataFrame:
    """Return ``item``, ``size``, ``bucket`` and ``tiles`` for each member of a multi-item bucket.

    Each bucket belongs to a single band, so bands are processed in batches, and each batch's
    shuffle files are cleaned up before the next one starts.
    """
    bands_per_batch = -(-banding.bands // _BAND_BATCHES)
    count_aggs = (F.count("*").alias("n"), tiling.tiles().alias("tiles"))
    batch_results = []
    for first_band in range(1, banding.bands + 1, bands_per_batch):
        bucket = F.explode(F.slice("buckets", first_band, bands_per_batch))
        members = items.select("item", "size", bucket.alias("bucket"))
        shared_buckets = (
            members.groupBy("bucket").agg(*count_aggs).filter(F.col("n") > 1).drop("n")
        )
        batch_results.append(store(lookup(members, shared_buckets, "bucket")))
    return union_all(batch_results)


def _label_items(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingStrategy,
) -> DataFrame:
    """Return the connected component ``label`` of every ``item`` that shares a bucket."""

    def merge_components(cells: DataFrame, labelled_texts: DataFrame) -> DataFrame:
        groups = cells.groupBy("cell").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
        # Materialize the edges: a retried task may pick different ones, and attempts must not mix.
        components = find_connected_components(
            store(find_spanning_edges(groups, labelled_texts, similarity))
        )
        joined = lookup(
            labelled_texts, components.toDF("label", "component"), "label", "left"
        )
        return store(
            joined.select("item", F.coalesce("component", "label").alias("label"))
        )

    labels = merge_components(
        tiling.own_cells(members), texts.withColumn("label", F.col("item"))
    )
    skewed_members = members.filter(F.col("tiles") > 1)
    if skewed_members.isEmpty():
        return labels

    # Every missing edge has an endpoint outside the largest component (is_outsider) and one that
    # is a hub (is_hub). So only the smaller group needs comparing against the whole bucket: either
    # the few outliers, or the single original of many variants.
    candidates = store(
        filter_candidate_members(
            _group_oversized_buckets(skewed_members.join(labels, "item")),
            texts,
            similarity,
        )
    )
    fewer_hubs = (F.count_if("is_hub") < F.count_if("is_outsider")).alias("fewer_hubs")
    candidates = lookup(
        candidates, candidates.groupBy("bucket").agg(fewer_hubs), "bucket"
    )
    is_probe = F.when(F.col("fewer_hubs"), F.col("is_hub")).otherwise(
        F.col("is_outsider")
    )
    candidates = candidates.select("bucket", "item", "size", is_probe.alias("is_open"))
    if candidates.filter("is_open").isEmpty():
        return labels
    return merge_components(tiling.cross_cells(candidates), texts.join(labels, "item"))


def _group_oversized_buckets(skewed_members: DataFrame) -> DataFrame:
    """Rekey each bucket by its largest component and flag all other members as ``is_outsider``.

    A large cluster of near-duplicates fills a bucket in every band. Rekeying merges these buckets,
    so an item outside the cluster is compared against it once instead of once per band.
    """
    component_sizes = (
        skewed_members.groupBy("bucket", "label").count().groupBy("bucket")
    )
    largest = component_sizes.agg(
        F.max(F.struct("count", "label"))["label"].alias("crowd")
    )
    rekeyed = lookup(skewed_members, largest, "bucket").select(
        F.col("crowd").alias("bucket"),
        "item",
        "size",
        (F.col("label") != F.col("crowd")).alias("is_outsider"),
    )
    return store(rekeyed.distinct())
