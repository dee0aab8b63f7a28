"""Exact top-k document search by dot product for many sparse query vectors.

Joining queries to documents on their terms is quadratic for frequent terms. This search prunes
most of that work:

1. Documents are hash-partitioned into shards of bounded size, and each term's maximum weight per
   shard is recorded. A term's k-th highest maximum gives a score that k documents achieve, which
   is a threshold that every result of a query with that term must meet.
2. A query is routed only to the shards where one of its terms, combined with the more frequent
   terms, can meet the threshold.
3. Each task scores a bounded number of queries against one shard (see ``shard_scoring``), and the
   per-shard results are merged.

Based on MaxScore (Turtle and Flood, 1995), block-max indexes (Ding and Suel, 2011)
and L2AP (Anastasiu and Karypis, 2014).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.operators.joins import lookup
from retailmart.operators.ranking import SCORE_DECIMALS, score_desc, top_k_per_group
from retailmart.operators.shard_scoring import score_shard
from retailmart.workspace import materialize

# Target number of postings per shard, and of query terms per task.
ENTRIES_PER_TASK = 2_000_000

# Scores this close to the threshold may still tie with it after rounding.
_TIE_MARGIN = 2 * 10**-SCORE_DECIMALS


def find_top_matches(
    queries: DataFrame,
    postings: DataFrame,
    k: int,
    min_score: float = 0.0,
    shards: int = 1,
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score of at least ``min_score``.

    ``queries`` has (``query``, ``term``, ``weight``) and is read more than once. ``postings`` has
    (``doc``, ``term``, ``weight``), with about ``ENTRIES_PER_TASK`` rows per shard.
    Documents must have positive weights and an L2 norm of at most 1. A negative query weight
    penalises documents containing the term. Returns ``query``, ``doc``, ``score`` and ``rank``,
    with ties broken by the smallest ``doc``.
    """
    # Identical vectors tie for every query, so only the first k duplicates can appear in results.
    candidates = top_k_per_group(
        _collect_sparse_vectors(postings, "doc"), ["entries"], ["doc"], k
    ).drop("rank")
    shard = F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int")
    documents = materialize(candidates.withColumn("shard", shard))
    routes = _route_queries_to_shards(queries, documents, k, float(min_score))
    routed_queries = materialize(
        _collect_sparse_vectors(queries, "query").join(routes, "query")
    )
    scores = _score_in_tiles(routed_queries, documents, k, shards)
    matches = scores.filter((F.col("score") > 0) & (F.col("score") >= min_score))
    return top_k_per_group(matches, ["query"], [score_desc("score"), "doc"], k)


def _collect_sparse_vectors(weights: DataFrame, id_col: str) -> DataFrame:
    """Collect each text's term weights into an ``entries`` array, bounded by its word count."""
    entries = F.sort_array(F.collect_list(F.struct("term", "weight")))
    return weights.groupBy(id_col).agg(entries.alias("entries"))


def _route_queries_to_shards(
    queries: DataFrame, documents: DataFrame, k: int, min_score: float
) -> DataFrame:
    """Return each ``query`` with its score threshold (``bar``) and every ``shard`` that may meet it."""
    weight = F.col("weight")
    max_weight = F.col("peak")
    shard_stats = materialize(
        documents.select("shard", F.inline("entries"))
        .groupBy("term", "shard")
        .agg(F.max(weight).alias("peak"), F.count("*").alias("holders"))
    )
    term_bounds = (
        top_k_per_group(shard_stats, ["term"], [max_weight.desc(), "shard"], k)
        .groupBy("term")
        .agg(
            F.max(max_weight).alias("highest"),
            F.max(F.when(F.col("rank") == k, max_weight)).alias("attained"),
            F.sum("holders").alias("commonness"),
        )
    )
    frequency_window = Window.partitionBy("query").orderBy(F.desc("commonness"), "term")
    prefix_window = frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    query_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A negative query weight invalidates the lower bound derived from the maximum term weights.
    lower_bound = F.when(
        F.min(weight).over(query_window) >= 0,
        F.max(weight * F.col("attained")).over(query_window),
    )
    # The score from more frequent terms is bounded by their max weights and the query's prefix norm.
    positive_weight = F.when(weight > 0, weight)
    prefix_bound = F.least(
        F.sum(positive_weight * F.col("highest")).over(prefix_window),
        F.sqrt(F.sum(positive_weight * positive_weight).over(prefix_window)),
    )
    query_bounds = lookup(queries, term_bounds, "term").withColumns(
        {
            "bar": F.greatest(lower_bound, F.lit(min_score)),
            "reach": F.coalesce(prefix_bound, F.lit(0.0)),
        }
    )
    may_meet_threshold = (weight > 0) & (
        weight * max_weight + F.col("reach") >= F.col("bar") - _TIE_MARGIN
    )
    routes = lookup(query_bounds, shard_stats, "term", where=may_meet_threshold)
    return routes.select("query", "shard", "bar").distinct()


def _score_in_tiles(
    routed_queries: DataFrame, documents: DataFrame, k: int, shards: int
) -> DataFrame:
    """Score each shard's queries across replicas of it (tiles), scaled to the load and core count."""
    cores = routed_queries.sparkSession.sparkContext.defaultParallelism
    tiles_for_cores = min(cores, 2 * cores // shards)
    tiles_for_load = F.ceil(F.sum(F.size("entries")) / ENTRIES_PER_TASK)
    num_tiles = F.greatest(tiles_for_load, F.lit(tiles_for_cores)).cast("int")
    tile_counts = materialize(
        routed_queries.groupBy("shard").agg(num_tiles.alias("tiles"))
    )

    def group_by_tile(vectors: DataFrame, replica_id: Column) -> GroupedData:
        return (
            lookup(vectors, tile_counts, "shard")
            .withColumn("tile", replica_id)
            .withColumn("tile", F.col("tile") * shards + F.col("shard"))
            .drop("shard", "tiles")
            .repartitionById(2 * cores + shards, "tile")
            .groupBy("tile")
        )

    def score_tile(tile_queries: pa.Table, tile_documents: pa.Table) -> pa.Table:
        return score_shard(tile_queries, tile_documents, k, _TIE_MARGIN)

    salted_queries = group_by_tile(
        routed_queries, F.pmod(F.hash("query"), F.col("tiles"))
    )
    replicated_docs = group_by_tile(
        documents, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    output_schema = StructType(
        [routed_queries.schema["query"], documents.schema["doc"]]
    ).add("score", "double")
    return salted_queries.cogroup(replicated_docs).applyInArrow(
        score_tile, output_schema.toNullable()
    )
