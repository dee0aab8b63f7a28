"""Approximate nearest neighbour search: LSH candidates, ranked by exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm import ragged
from retailmart.llm.cross_polytope import CrossPolytopeHash
from retailmart.llm.frames import store
from retailmart.llm.kernels import (
    flatten_list_array,
    to_list_array,
    map_batches,
    map_cells,
)
from retailmart.llm.vectors import (
    VectorBatch,
    n_components,
    unpack_embeddings,
    pack_valid_vectors,
)
from retailmart.operators.joins import lookup, union_all
from retailmart.operators.ranking import top_k_per_group

_SCORE_SCHEMA = "query_id long, vec_id long, score double"
_MIN_BITS = 3
_MAX_BATCH_ELEMENTS = 2_000_000
# Scores from a matrix product can differ from pairwise scores due to floating-point rounding.
_DOT_PRODUCT_TOLERANCE = 1e-9
# Every query also probes this small bucket, so that it always has enough candidates.
# The bucket forms a separate hash table, whose index equals the bucket id.
_FALLBACK_BUCKET = -1


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by cosine, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. The number of probes is tuned on a
    sample of the queries to reach the target ``recall``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the
    smaller id. Rows are skipped if the id is null or the vector is null, empty or zero, or has a
    null or non-finite component. Duplicate ids keep the vector whose bytes sort first. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input returns no rows.
    """
    queries = store(pack_valid_vectors(queries))
    index = VectorIndex.build(pack_valid_vectors(vectors), k)
    return index.search(queries, index.probes_for(queries, recall))


@dataclass(frozen=True)
class VectorIndex:
    """LSH index for top-``k`` search: materialized vectors with their bucket in each hash table."""

    entries: DataFrame
    hashing: CrossPolytopeHash
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        tables: int = 10,
        bucket_size: int = 512,
        seed: int = 0,
    ) -> VectorIndex:
        """Index the output of ``pack_valid_vectors``, targeting an average ``bucket_size``."""
        if k < 1:
            raise ValueError("k must be at least 1")
        # Identical vectors only need their k + 1 smallest ids, as one may be the query's own.
        vectors = store(
            top_k_per_group(vectors, ["embedding"], ["vec_id"], k + 1).drop("rank")
        )
        count, dimensions = vectors.agg(F.count("*"), F.max(n_components())).first()
        bits = max(_MIN_BITS, round(math.log2(max(count, 1) / bucket_size)))
        hasher = CrossPolytopeHash(dimensions or 1, bits, tables, seed)
        return cls(
            store(vectors.withColumn("buckets", _probe_buckets(hasher, 1))), hasher, k
        )

    def search(
        self, queries: DataFrame, probes: int, tile_size: int = 4096
    ) -> DataFrame:
        """Rank the candidates in each query's ``probes`` most likely buckets per hash table.

        ``queries`` must come from ``pack_valid_vectors``. Each task scores at most about
        ``tile_size`` queries against as many vectors, which spreads skewed buckets across tasks,
        and emits only each query's top candidates. Hash tables are searched sequentially, so only
        one shuffled copy of the vectors is on disk at a time.
        """
        fallback = self.entries.orderBy("vec_id").limit(self.k + 1)
        entries = self.entries.union(
            fallback.withColumn("buckets", F.array(F.lit(_FALLBACK_BUCKET)))
        )
        query_buckets = F.array_append(
            _probe_buckets(self.hashing, probes), _FALLBACK_BUCKET
        )
        hashed_queries = store(queries.withColumn("buckets", query_buckets))
        members = (
            entries.withColumn("is_query", F.lit(False))
            .union(hashed_queries.withColumn("is_query", F.lit(True)))
            .select(
                "vec_id", "embedding", "is_query", F.explode("buckets").alias("bucket")
            )
        )

        is_query = F.col("is_query")
        tile_counts = members.groupBy("bucket").agg(
            F.ceil(F.count_if(is_query) / tile_size).alias("query_tiles"),
            F.ceil(F.count_if(~is_query) / tile_size).alias("entry_tiles"),
        )

        def if_query(query_value: Column, entry_value: Column) -> Column:
            return F.when(is_query, query_value).otherwise(entry_value)

        query_tiles = F.col("query_tiles")
        entry_tiles = F.col("entry_tiles")
        other_tile = F.col("other")
        tile = F.pmod(F.xxhash64("vec_id"), if_query(query_tiles, entry_tiles))
        other_tile_ids = F.sequence(F.lit(0), if_query(entry_tiles, query_tiles) - 1)
        cell = F.xxhash64(
            "bucket", if_query(tile, other_tile), if_query(other_tile, tile)
        )
        cells = (
            lookup(
                members,
                store(tile_counts.filter(query_tiles * entry_tiles > 0)),
                "bucket",
            )
            .withColumn("other", F.explode(other_tile_ids))
            .select("vec_id", "embedding", "is_query", "bucket", cell.alias("cell"))
        )

        def search_table(table: int) -> DataFrame:
            table_cells = cells.filter(
                F.shiftright("bucket", self.hashing.bits) == table
            ).drop("bucket")
            return store(
                self._top(
                    map_cells(
                        table_cells, partial(_score_cells, k=self.k), _SCORE_SCHEMA
                    )
                )
            )

        return self._ranked(
            union_all(map(search_table, range(_FALLBACK_BUCKET, self.hashing.tables)))
        )

    def probes_for(
        self, queries: DataFrame, recall: float, sample_size: int = 500
    ) -> int:
        """Return the fewest probes that reach ``recall`` against brute force on a query sample."""
        sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
        ground_truth = (
            self.brute_force(sample)
            .join(self.entries.drop("embedding"), "vec_id")
            .toArrow()
        )
        if not ground_truth.num_rows:
            return 1
        query_batch = VectorBatch.of(sample.sort_by("vec_id"), self.hashing.dimensions)
        query_idx = np.searchsorted(
            query_batch.ids, ground_truth["query_id"].to_numpy()
        )
        true_buckets = flatten_list_array(ground_truth["buckets"].combine_chunks())[
            0
        ].reshape(ground_truth.num_rows, -1, 1)
        probes = 1
        while True:
            probes *= 2
            probed = self.hashing.buckets(
                query_batch.matrix[:, : self.hashing.dimensions], probes
            )
            hits = [
                (probed[i] == buckets).any(axis=0)
                for i, buckets in zip(query_idx, true_buckets)
            ]
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= min(
                recall, 1
            )
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1

    def brute_force(self, queries: pa.Table) -> DataFrame:
        """Return exact neighbours for a few valid, packed queries in one scan of the index."""
        k, dimensions = self.k, self.hashing.dimensions
        query_batch = VectorBatch.of(queries, dimensions)

        def score_batches(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                yield _merge_top_k(
                    _find_candidate_pairs(
                        query_batch,
                        VectorBatch.of(batch, query_batch.matrix.shape[1]),
                        k,
                    ),
                    k,
                )

        return self._ranked(
            map_batches(self.entries.drop("buckets"), score_batches, _SCORE_SCHEMA)
        )

    def _ranked(self, scored_pairs: DataFrame) -> DataFrame:
        unique_pairs = scored_pairs.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return self._top(unique_pairs)

    def _top(self, unique_pairs: DataFrame) -> DataFrame:
        ranked = top_k_per_group(
            unique_pairs, ["query_id"], [F.desc("score"), "vec_id"], self.k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _probe_buckets(hasher: CrossPolytopeHash, probes: int) -> Column:
    """Return the bucket ids to probe for each ``embedding``, across all hash tables."""
    elements_per_row = probes * max(hasher.tables, 2 * hasher.dimensions)

    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        matrix = unpack_embeddings(embeddings, hasher.dimensions)[
            :, : hasher.dimensions
        ]
        chunks = ragged.iter_weighted_slices(
            np.full(len(matrix), elements_per_row), _MAX_BATCH_ELEMENTS // 8
        )
        buckets = np.concatenate(
            [hasher.buckets(matrix[chunk], probes) for chunk in chunks]
        )
        return to_list_array(buckets.ravel(), np.full(len(matrix), buckets[0].size))

    return F.arrow_udf(hash_vectors, "array<long>")("embedding")


def _score_cells(rows: pa.RecordBatch, cell_sizes: np.ndarray, k: int):
    vectors = VectorBatch.of(rows)
    is_query = rows["is_query"].to_numpy(zero_copy_only=False)
    candidates = []
    for cell in np.split(np.arange(rows.num_rows), np.cumsum(cell_sizes)[:-1]):
        query_mask = is_query[cell]
        candidates += _find_candidate_pairs(
            vectors.take(cell[query_mask]), vectors.take(cell[~query_mask]), k
        )
    return _merge_top_k(candidates, k)


def _find_candidate_pairs(
    queries: VectorBatch, entries: VectorBatch, k: int
) -> list[tuple]:
    """Return each query's top ``k`` entries as batches of (query ids, vector ids, scores)."""
    candidates = []
    if not len(entries.ids):
        return candidates
    elements_per_query = np.full(len(queries.ids), entries.matrix.size)
    for chunk in ragged.iter_weighted_slices(elements_per_query, _MAX_BATCH_ELEMENTS):
        batch = queries.take(chunk)
        approx_scores = (
            batch.matrix @ entries.matrix.T / np.outer(batch.norms, entries.norms)
        )
        not_self = batch.ids[:, None] != entries.ids
        kth = max(len(entries.ids) - k, 0)
        cutoff = np.partition(np.where(not_self, approx_scores, -np.inf), kth, axis=1)[
            :, [kth]
        ]
        query_idx, entry_idx = np.nonzero(
            not_self & (approx_scores >= cutoff - _DOT_PRODUCT_TOLERANCE)
        )
        left = batch.take(query_idx)
        right = entries.take(entry_idx)
        scores = (left.matrix * right.matrix).sum(axis=1) / (left.norms * right.norms)
        candidates.append(_merge_top_k([(left.ids, right.ids, scores)], k))
    return candidates


def _merge_top_k(candidates: list[tuple], k: int) -> tuple:
    """Merge batches of scored pairs, keeping the top ``k`` distinct vectors per query."""
    if not candidates:
        return [], [], []
    query_ids, vec_ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[ragged.run_start_mask(query_ids[order], vec_ids[order])]
    rank = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_idx = order[rank < k]
    return query_ids[top_idx], vec_ids[top_idx], scores[top_idx]
