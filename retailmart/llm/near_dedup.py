"""Find groups of near-duplicate documents and keep one document per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.buckets import SimilarityConfig, TilingStrategy
from retailmart.llm.frames import unnest_columns, document_key, nest_columns
from retailmart.llm.minhash import LshBanding, cluster_texts
from retailmart.operators.joins import lookup

# Probability of missing a pair exactly at the threshold. More similar pairs are missed less often.
_FALSE_NEGATIVE_RATE = 1e-6
_SIGNATURE_LENGTH = 384


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingStrategy = TilingStrategy(),
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are directly or transitively similar.

    Returns one row per input row: ``doc_id``, ``n_shingles``, the group's minimum id as
    ``component_id``, and ``kept``, which is true when the two ids are equal.

    Texts are never truncated. A null text or one without words has no shingles and matches
    nothing. Duplicate rows get the same result; other rows that share an id are each evaluated on
    their own text. ``component_id`` is null only if every id in the group is null. Other columns
    are ignored. Empty input returns no rows.
    """
    clustered = _cluster_documents(documents, similarity, tiling).withColumn(
        "doc_id", F.col("key.doc_id")
    )
    component_ids = clustered.groupBy("cluster").agg(
        F.min("doc_id").alias("component_id")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return lookup(clustered, component_ids, "cluster").select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingStrategy = TilingStrategy(),
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    Keeps the row with the lowest id (nulls last), breaking ties by the lowest text hash.
    Exact duplicate rows are collapsed into one.
    """
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = (
        _cluster_documents(documents, similarity, tiling)
        .groupBy("cluster")
        .agg(min_key.alias("key"))
    )
    nested_docs = nest_columns(documents, key=document_key())
    return unnest_columns(
        nested_docs.join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
    )


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, tiling: TilingStrategy
) -> DataFrame:
    banding = LshBanding.tuned(
        similarity.threshold, _FALSE_NEGATIVE_RATE, _SIGNATURE_LENGTH
    )
    texts = documents.select(document_key().alias("key"), "text")
    return cluster_texts(texts, similarity, banding, tiling)
