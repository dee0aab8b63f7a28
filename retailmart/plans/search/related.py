"""Find related documents with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Each LSH band takes a weighted sample from all of a document's terms. Within a band, a term has the
same hash in every document, so similar documents tend to sample the same terms. Only these
candidate pairs are scored, using exact cosine similarity. A document's weights are shuffled at most
once per candidate group rather than once per pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from retailmart.operators.cells import build_candidate_groups
from retailmart.operators.joins import lookup, repartition_small_scan
from retailmart.operators.ranking import score_desc, top_k_per_group
from retailmart.operators.text_blocks import split_terms
from retailmart.plans.search.index import SearchIndex
from retailmart.sources.documents import doc_id
from retailmart.workspace import materialize

_LSH_BANDS = 16
_HASHES_PER_BAND = 4
_BUCKET_SIZE = 32

# Approximate number of group members per scoring task, and of terms the task processes at a time.
_MEMBERS_PER_BATCH = 16_384
_TERMS_PER_BATCH = 500_000


def find_related_documents(
    index: SearchIndex, top_k: int = 3, min_score: float = 0.3
) -> DataFrame:
    """Return each document's nearest neighbours as ``related_id``, ``rank`` and exact ``score``.

    Candidate generation is approximate, so a few top matches may be missed. Duplicate documents
    are searched only once.
    """
    entries = F.sort_array(F.collect_list(F.struct("term", "weight", "is_shared")))
    term_flags = index.vocabulary.select("term", (F.col("df") > 1).alias("is_shared"))
    documents = materialize(
        lookup(index.weights(), term_flags, "term")
        .groupBy(doc_id("doc").alias("doc_id"))
        .agg(entries.alias("entries"))
        .withColumn("digest", F.unhex(F.sha2(F.to_json("entries"), 256)))
    )
    canonical_ids = materialize(
        documents.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    id_map = materialize(
        lookup(documents, canonical_ids, "digest").select("doc_id", "original")
    )
    duplicates = materialize(
        id_map.filter(F.col("doc_id") != F.col("original")).select("doc_id")
    )
    unique_docs = documents.join(duplicates, "doc_id", "left_anti").select(
        "doc_id", "entries"
    )
    pairs = find_candidate_pairs(unique_docs.toDF("original", "entries"))
    similar_pairs = materialize(
        pairs.filter(F.col("score") >= min_score).withColumnRenamed(
            "seeker", "original"
        )
    )

    # Keep one extra match to allow for the self-match, which is filtered out below.
    order = [score_desc("score"), "related_id"]
    limit = top_k + 1
    target_docs = top_k_per_group(
        id_map.toDF("related_id", "target"), ["target"], order[1:], limit
    )
    matches = lookup(similar_pairs, target_docs.drop("rank"), "target")
    top_matches = top_k_per_group(matches, ["original"], order, limit).drop("rank")
    related = lookup(id_map, top_matches, "original").filter(
        F.col("doc_id") != F.col("related_id")
    )
    ranked = top_k_per_group(related, ["doc_id"], order, top_k)
    return ranked.select("doc_id", "related_id", "rank", "score")


def find_candidate_pairs(unique_docs: DataFrame) -> DataFrame:
    """Bucket documents by LSH on ``entries`` and return ``seeker``, ``target`` and ``score``."""
    band = F.col("lottery")
    # Skip terms that occur in only one document, since they cannot match another document.
    sampling_keys = F.transform(
        F.filter("entries", lambda entry: entry["is_shared"]),
        lambda entry: F.struct(
            _weighted_sampling_key(entry, band).alias("wait"),
            entry["term"].alias("term"),
        ),
    )
    bucket_ids = F.array(
        *(F.xxhash64(band, F.slice("drawn", 1, n)) for n in range(_HASHES_PER_BAND + 1))
    )
    bucket_paths = materialize(
        repartition_small_scan(
            unique_docs.filter(F.array_contains("entries.is_shared", True))
        )
        .withColumn("lottery", F.explode(F.sequence(F.lit(1), F.lit(_LSH_BANDS))))
        .withColumn("drawn", F.sort_array(sampling_keys)["term"])
        .select("original", F.array_distinct(bucket_ids).alias("cells"))
    )
    return _score_pairs(
        materialize(
            build_candidate_groups(bucket_paths.toDF("item", "cells"), _BUCKET_SIZE)
        ),
        unique_docs,
    )


def _score_pairs(groups: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Compute the ``score`` of each distinct pair from a group's ``seekers`` and ``targets``."""
    members = F.array_union("seekers", "targets")
    member_count = groups.agg(F.sum(F.size(members))).first()[0] or 0
    num_batches = max(
        groups.sparkSession.sparkContext.defaultParallelism,
        member_count // _MEMBERS_PER_BATCH,
    )
    # Groups with the same first documents mostly overlap, so batch them together to share weights.
    batch_id = F.pmod(
        F.hash(F.col("seekers")[0], F.col("targets")[0]), F.lit(num_batches)
    )
    batch_members = groups.select(
        batch_id.alias("batch"), F.explode(members).alias("original")
    ).distinct()
    # Terms contain no spaces, and a space-delimited string is more compact than an array.
    weights = unique_docs.select(
        "original", F.array_join("entries.term", " ").alias("terms"), "entries.weight"
    )

    def group_by_batch(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_batches, "batch").groupBy("batch")

    id_type = unique_docs.schema["original"].dataType.simpleString()
    return (
        group_by_batch(groups.withColumn("batch", batch_id))
        .cogroup(group_by_batch(batch_members.join(weights, "original")))
        .applyInArrow(_score_batch, f"seeker {id_type}, target {id_type}, score double")
        .distinct()
    )


def _score_batch(groups: pa.Table, held: pa.Table) -> pa.Table:
    doc_ids = held["original"].combine_chunks()

    def explode_members(column: str) -> pa.Table:
        member_lists = groups[column].combine_chunks()
        row_indices = pc.index_in(member_lists.flatten(), doc_ids).cast(pa.int64())
        return pa.table(
            {"group": member_lists.value_parent_indices(), column: row_indices}
        )

    pairs = explode_members("seekers").join(
        explode_members("targets"), "group", use_threads=False
    )
    pair_keys = np.unique(
        pairs["seekers"].to_numpy() * len(doc_ids) + pairs["targets"].to_numpy()
    )
    sources, targets = np.divmod(pair_keys, len(doc_ids))
    scores = _compute_dot_products(held, sources, targets)
    return pa.table(
        {
            "seeker": doc_ids.take(sources),
            "target": doc_ids.take(targets),
            "score": scores,
        }
    )


def _compute_dot_products(
    held: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the sparse dot product of each row pair, summing in the shorter row's term order."""
    terms = split_terms(held)
    term_ids = terms.flatten().dictionary_encode().indices.to_numpy()
    weights = pc.list_flatten(held["weight"]).to_numpy()
    sizes = terms.value_lengths().to_numpy()
    keys = terms.value_parent_indices().to_numpy() * len(term_ids) + term_ids
    order = np.argsort(keys)
    end_offsets = np.cumsum(sizes)
    keys, weights_by_key = keys[order], weights[order]

    shorter, longer = np.where(
        sizes[left] <= sizes[right], [left, right], [right, left]
    )
    splits = np.flatnonzero(np.diff(np.cumsum(sizes[shorter]) // _TERMS_PER_BATCH)) + 1
    scores = []
    for short_rows, long_rows in zip(
        np.split(shorter, splits), np.split(longer, splits)
    ):
        pair_idx = np.repeat(np.arange(len(short_rows)), sizes[short_rows])
        entry_idx = (
            np.arange(len(pair_idx))
            + (end_offsets[short_rows] - np.cumsum(sizes[short_rows]))[pair_idx]
        )
        probe_keys = long_rows[pair_idx] * len(term_ids) + term_ids[entry_idx]
        match_idx = np.searchsorted(keys[:-1], probe_keys)
        products = (
            weights[entry_idx]
            * weights_by_key[match_idx]
            * (keys[match_idx] == probe_keys)
        )
        scores.append(np.bincount(pair_idx, products, len(short_rows)))
    return np.concatenate(scores)


def _weighted_sampling_key(entry: Column, band: Column) -> Column:
    """Return an exponential key: a term sorts first with probability proportional to weight**2."""
    uniform = (F.shiftrightunsigned(F.xxhash64(band, entry["term"]), 11) + 1) / float(
        2**53
    )
    return -F.log(uniform) / (entry["weight"] * entry["weight"])
