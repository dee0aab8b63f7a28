"""Semantic search for relevant documents that keyword search cannot find.

Latent semantic analysis (LSA) learns a low-dimensional embedding for each term from all postings,
so terms that occur in similar contexts get similar vectors. Queries and documents are embedded as
the weighted sum of their term vectors. Every query is scored against every document in tiles of
bounded size, so the results are exact. Scoring costs O(distinct queries * documents), while shuffle
and storage cost only O(distinct queries + documents).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions.text import title
from retailmart.operators.ranking import SCORE_DECIMALS, score_desc, top_k_per_group
from retailmart.operators.text_blocks import (
    TextBlocks,
    to_arrow_column,
    to_matrix,
    split_terms,
)
from retailmart.plans.search.index import SearchIndex
from retailmart.plans.search.retrieval import (
    MAX_RESULTS,
    join_results_to_requests,
    get_valid_requests,
)
from retailmart.sources.documents import doc_id
from retailmart.workspace import run_in_parallel, materialize

# Number of dimensions in each term embedding.
DIMENSIONS = 48

_POWER_ITERATIONS = 2
# Scores and relative singular values below this threshold are treated as rounding errors.
_EPSILON = 1e-6

# Scores within this margin of the k-th score may still tie with it after rounding.
_TIE_MARGIN = 2 * 10**-SCORE_DECIMALS

# Maximum number of queries, and of documents, per tile. Its queries are scored in small batches.
_TILE_SIDE = 8192
_QUERIES_PER_BATCH = 256


def train_term_embeddings(index: SearchIndex) -> DataFrame:
    """Learn an embedding ``vector`` for each ``term`` in the corpus.

    Randomized SVD with power iteration finds the top singular vectors of the term-document matrix
    (Halko, Martinsson and Tropp, 2011). Each is then scaled by its singular value.
    """
    corpus = TextBlocks.of(index.weights(), "doc")
    signs = (
        2.0 * F.getbit(F.xxhash64("term"), F.lit(bit)) - 1 for bit in range(DIMENSIONS)
    )
    terms = index.vocabulary.select("term", F.array(*signs).alias("vector"))
    for _ in range(_POWER_ITERATIONS):
        terms = corpus.there_and_back(terms, DIMENSIONS)
    terms = materialize(terms)
    documents = corpus.map_sums(
        terms,
        lambda _, sums: pa.table({"vector": to_arrow_column(sums)}),
        "vector array<double>",
    )

    term_gram, doc_gram = run_in_parallel(
        terms.sparkSession,
        lambda: _compute_gram_matrix(terms),
        lambda: _compute_gram_matrix(documents),
    )
    term_eigvals, term_eigvecs = np.linalg.eigh(term_gram)
    whitening = term_eigvecs / np.sqrt(
        np.where(term_eigvals > term_eigvals[-1] * _EPSILON**2, term_eigvals, np.inf)
    )
    doc_eigvals, doc_eigvecs = np.linalg.eigh(whitening.T @ doc_gram @ whitening)
    projection = whitening @ doc_eigvecs * np.sqrt(np.maximum(doc_eigvals, 0))
    return materialize(terms.withColumn("vector", _multiply_by_matrix(projection)))


def search_by_embedding(
    index: SearchIndex, embeddings: DataFrame, requests: DataFrame
) -> DataFrame:
    """For each valid request, rank up to k nearest documents that contain none of its terms.

    Returns ``request_id``, ``rank``, ``doc_id``, ``title`` and ``score``, the cosine similarity of
    the query and document embeddings. Ties are broken by ascending path. Requests with no
    in-vocabulary terms return no rows.
    """
    valid_requests = get_valid_requests(requests)
    query_weights = materialize(
        index.weigh_queries(valid_requests.select("query", "text").distinct())
    )
    queries, documents = run_in_parallel(
        requests.sparkSession,
        lambda: _embed_texts(query_weights, embeddings, "query"),
        lambda: _embed_texts(index.weights(), embeddings, "doc"),
    )
    scores = _find_top_k_per_shard(queries, documents, MAX_RESULTS)
    matches = top_k_per_group(
        scores, ["query"], [score_desc("score"), "doc"], MAX_RESULTS
    )
    return join_results_to_requests(valid_requests, matches).select(
        "request_id",
        "rank",
        doc_id("doc").alias("doc_id"),
        title(doc_id("doc")).alias("title"),
        "score",
    )


def _embed_texts(weights: DataFrame, embeddings: DataFrame, id_col: str) -> DataFrame:
    """Embed texts into serialized Arrow blocks of ``name``, ``terms`` and unit ``vector``.

    Each block, stored in the ``pack`` column, forms one side of a tile.
    """
    block_size = _TILE_SIDE

    def serialize_blocks(texts: pa.Table, sums: np.ndarray) -> pa.Table:
        norms = np.linalg.norm(sums, axis=1)
        is_nonzero = norms > 0
        vectors = to_arrow_column(sums[is_nonzero] / norms[is_nonzero, None])
        embedded = (
            texts.select(["name", "terms"])
            .filter(is_nonzero)
            .append_column("vector", vectors)
        )
        blocks = [
            _serialize_to_arrow(embedded.slice(start, block_size))
            for start in range(0, len(embedded), block_size)
        ]
        return pa.table({"pack": pa.array(blocks, pa.binary())})

    blocks = TextBlocks.of(weights, id_col).map_sums(
        embeddings, serialize_blocks, "pack binary"
    )
    return materialize(
        blocks.withColumn("number", F.monotonically_increasing_id()), "zstd"
    )


def _find_top_k_per_shard(
    queries: DataFrame, documents: DataFrame, k: int
) -> DataFrame:
    """Return each query's ``k`` nearest documents per shard, excluding those with a query term.

    Each task streams its shard block by block and keeps a running top k for its queries, so no text
    is replicated through a shuffle. The shard count is sized to the available cores and does not
    grow with the data.
    """

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, top_matches = {}, {}
        for batch in batches:
            for block_id, *blocks in zip(
                batch["number"].to_pylist(), batch["pack"], batch["held"]
            ):
                query_block, doc_block = (
                    pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks
                )
                top_matches[block_id] = _update_top_k(
                    top_matches.get(block_id), query_block, doc_block, k
                )
                if block_id not in query_ids:
                    query_ids[block_id] = pa.array(
                        query_block["name"].to_pylist(), pa.binary()
                    )
        for block_id, matches in top_matches.items():
            columns = [
                query_ids[block_id].take(matches["asker"]),
                matches["doc"],
                matches["score"],
            ]
            yield from pa.table(columns, names=["query", "doc", "score"]).to_batches()

    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(2, 2 * num_cores // max(queries.rdd.getNumPartitions(), 1))
    doc_blocks = documents.select(F.col("pack").alias("held")).coalesce(num_shards)
    tiles = doc_blocks.crossJoin(queries.hint("shuffle_replicate_nl"))
    return tiles.mapInArrow(search_shard, "query binary, doc string, score double")


def _update_top_k(
    previous: pa.Table | None, query_block: pa.Table, doc_block: pa.Table, k: int
) -> pa.Table:
    """Merge one tile's matches with the ``previous`` matches, keeping the top ``k`` per query."""
    thresholds = np.full((len(query_block), 1), _EPSILON)
    candidates = []
    if previous is not None:
        kth_matches = previous.filter(_places(previous) == k - 1)
        cutoffs = kth_matches["score"].to_numpy() - _TIE_MARGIN
        thresholds[kth_matches["asker"].to_numpy(), 0] = np.maximum(cutoffs, _EPSILON)
        candidates.append(previous)

    query_vectors = to_matrix(query_block["vector"])
    doc_vectors = to_matrix(doc_block["vector"])
    for query_slice, mask in _iter_disjoint_term_masks(query_block, doc_block):
        scores = query_vectors[query_slice] @ doc_vectors.T
        mask &= scores > thresholds[query_slice]
        if np.count_nonzero(mask) > 8 * k * len(scores):
            kth_scores = np.partition(scores * mask, -k)[:, -k, None]
            mask &= scores >= kth_scores - _TIE_MARGIN
        query_idx, doc_idx = np.divmod(np.flatnonzero(mask), len(doc_block))
        columns = [
            query_idx + query_slice.start,
            doc_block["name"].take(doc_idx),
            scores[query_idx, doc_idx],
        ]
        candidates.append(
            _take_top_k(pa.table(columns, names=["asker", "doc", "score"]), k)
        )
    return _take_top_k(pa.concat_tables(candidates), k)


def _iter_disjoint_term_masks(
    query_block: pa.Table, doc_block: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and a mask of the query-document pairs that share no terms."""
    query_terms = split_terms(query_block)
    doc_terms = split_terms(doc_block)
    is_query_term = pc.is_in(doc_terms.flatten(), query_terms.flatten())
    shared_terms = doc_terms.flatten().filter(is_query_term).dictionary_encode()
    doc_idx = doc_terms.value_parent_indices().filter(is_query_term).to_numpy()
    # One bit per term and document. The last row is for query terms that occur in no document.
    bitmaps = np.zeros(
        (len(shared_terms.dictionary) + 1, len(doc_block) // 64 + 1), "<i8"
    )
    np.add.at(
        bitmaps, (shared_terms.indices.to_numpy(), doc_idx // 64), 1 << doc_idx % 64
    )
    term_idx = (
        pc.index_in(query_terms.flatten(), shared_terms.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    offsets = np.append(0, np.cumsum(query_terms.value_lengths().to_numpy()))
    for start in range(0, len(query_block), _QUERIES_PER_BATCH):
        bounds = offsets[start : start + _QUERIES_PER_BATCH + 1]
        disjoint = ~np.bitwise_or.reduceat(
            bitmaps[term_idx[bounds[0] : bounds[-1]]], bounds[:-1] - bounds[0]
        )
        bits = np.unpackbits(
            disjoint.view(np.uint8), axis=1, count=len(doc_block), bitorder="little"
        )
        yield slice(start, start + _QUERIES_PER_BATCH), bits.view(bool)


def _take_top_k(matches: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches per query, by descending rounded score and then by ``doc``."""
    sort_keys = matches.append_column(
        "distance", [-matches["score"].to_numpy().round(SCORE_DECIMALS)]
    )
    order = [(name, "ascending") for name in ("asker", "distance", "doc")]
    ranked = matches.take(pc.sort_indices(sort_keys.combine_chunks(), order))
    return ranked.filter(_places(ranked) < k)


def _places(ranked: pa.Table) -> np.ndarray:
    query_idx = ranked["asker"].to_numpy()
    return np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)


def _serialize_to_arrow(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Multiply each ``vector`` by a small matrix."""

    def multiply(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(vectors.flatten().to_numpy().reshape(-1, DIMENSIONS) @ matrix)
        )

    return F.arrow_udf(multiply, "array<double>")("vector")


def _compute_gram_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute the Gram matrix by summing the outer product of each vector with itself."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS, DIMENSIONS))
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().reshape(-1, DIMENSIONS)
            total += rows.T @ rows
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_gram, "entry long, value double"
    )
    gram = np.zeros((DIMENSIONS, DIMENSIONS))
    for flat_idx, value in partial_sums.groupBy("entry").sum("value").collect():
        gram.flat[flat_idx] = value
    return gram
