"""Blockwise multiplication of sparse term weights by dense term vectors.

Joining postings to vectors shuffles a full vector per posting. Here each term's vector is shuffled
once per block that contains the term, regardless of how many documents in the block use it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from retailmart.workspace import materialize

_POSTINGS_PER_BLOCK = 1_500_000


@dataclass(frozen=True)
class TextBlocks:
    """Materialized ``texts`` (``name``, ``terms``, ``weights``) in ``count`` bounded-size blocks.

    Terms contain no spaces and are stored space-delimited, which is more compact than an array.
    ``needs`` holds the distinct (``block``, ``term``) pairs.
    """

    texts: DataFrame
    needs: DataFrame
    count: int

    @classmethod
    def of(cls, weights: DataFrame, id_col: str) -> Self:
        """Build blocks from materialized rows of ``id_col``, ``term`` and ``weight``."""
        parallelism = weights.sparkSession.sparkContext.defaultParallelism
        num_postings = weights.count()
        num_blocks = max(parallelism, num_postings // _POSTINGS_PER_BLOCK + 1)
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("weight", "term")), asc=False
        )
        terms = F.col("entries.term")
        documents = materialize(
            weights.groupBy(id_col)
            .agg(sorted_entries.alias("entries"))
            .select(
                id_col,
                F.array_join(terms, " "),
                "entries.weight",
                terms[0],
                F.size(terms),
            )
            .toDF("name", "terms", "weights", "lead", "size"),
            "zstd",
        )
        # Documents with the same top-weighted term tend to share other rare terms, so co-locate
        # them. Salt hot terms that would fill much of a block (fewer than 8 * num_blocks terms).
        posting_counts = documents.groupBy("lead").agg(F.sum("size").alias("load"))
        hot_terms = materialize(
            posting_counts.filter(F.col("load") > num_postings / num_blocks / 8)
        )
        block_hash = F.hash("lead", F.when(F.col("load").isNotNull(), F.col("name")))
        texts = documents.join(F.broadcast(hot_terms), "lead", "left").select(
            "name",
            "terms",
            "weights",
            F.pmod(block_hash, F.lit(num_blocks)).alias("block"),
        )
        block_terms = texts.select(
            "block", F.explode(F.split("terms", " ")).alias("term")
        ).distinct()
        return cls(texts, materialize(block_terms), num_blocks)

    def map_sums(
        self,
        vectors: DataFrame,
        map_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to each block's documents and their weighted sums of ``vectors``.

        ``vectors`` has ``term`` and ``vector`` columns. Terms without a vector are ignored.
        """

        def process_block(texts: pa.Table, terms: pa.Table) -> pa.Table:
            text_idx, term_idx, weights = _postings(texts, terms)
            return map_fn(
                texts,
                _weighted_scatter_add(
                    to_matrix(terms["vector"]), term_idx, weights, text_idx, len(texts)
                ),
            )

        return self._cogrouped(vectors, process_block, schema)

    def there_and_back(self, vectors: DataFrame, dimensions: int) -> DataFrame:
        """Compute new term vectors as ``A.T @ A @ vectors``, for the document-term matrix ``A``."""

        def process_block(texts: pa.Table, terms: pa.Table) -> pa.Table:
            text_idx, term_idx, weights = _postings(texts, terms)
            text_vectors = _weighted_scatter_add(
                to_matrix(terms["vector"]), term_idx, weights, text_idx, len(texts)
            )
            term_vectors = _weighted_scatter_add(
                text_vectors, text_idx, weights, term_idx, len(terms)
            )
            return pa.table(
                {"term": terms["term"], "vector": to_arrow_column(term_vectors)}
            )

        sum_exprs = ", ".join(f"sum(vector[{n}])" for n in range(dimensions))
        partial_sums = self._cogrouped(
            vectors, process_block, "term string, vector array<double>"
        )
        # Each block is already aggregated, so map-side aggregation would not shrink the shuffle.
        by_term = partial_sums.repartition("term").groupBy("term")
        return by_term.agg(F.expr(f"array({sum_exprs})").alias("vector"))

    def _cogrouped(
        self,
        vectors: DataFrame,
        block_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        def group_by_block(df: DataFrame) -> GroupedData:
            return df.repartitionById(self.count, "block").groupBy("block")

        block_vectors = vectors.select("term", "vector").join(self.needs, "term")
        return (
            group_by_block(self.texts)
            .cogroup(group_by_block(block_vectors))
            .applyInArrow(block_fn, schema)
        )


def split_terms(texts: pa.Table) -> pa.ListArray:
    """Split each document's space-delimited ``terms`` into a list."""
    return pc.split_pattern(texts["terms"].combine_chunks(), " ")


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    width = len(vectors[0]) if len(vectors) else 0
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width)


def to_arrow_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _postings(texts: pa.Table, terms: pa.Table) -> tuple[np.ndarray, ...]:
    """Return each posting's row index in ``texts``, row index in ``terms`` and weight."""
    term_lists = split_terms(texts)
    term_idx = pc.index_in(term_lists.flatten(), terms["term"].combine_chunks())
    columns = (
        term_lists.value_parent_indices(),
        term_idx,
        pc.list_flatten(texts["weights"]),
    )
    return tuple(column.filter(term_idx.is_valid()).to_numpy() for column in columns)


def _weighted_scatter_add(
    vectors: np.ndarray,
    source: np.ndarray,
    weight: np.ndarray,
    target: np.ndarray,
    num_targets: int,
) -> np.ndarray:
    """For each posting, add its ``source`` vector times its ``weight`` to its ``target`` row."""
    sums = np.empty((vectors.shape[1], num_targets))
    for total, values in zip(sums, vectors.T):
        total[:] = np.bincount(target, weight * values.take(source), num_targets)
    return sums.T
