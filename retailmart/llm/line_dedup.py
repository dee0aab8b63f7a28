"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm import prefix_filter, ragged
from retailmart.llm.buckets import (
    SimilarityConfig,
    TilingStrategy,
    find_later_duplicates,
)
from retailmart.llm.frames import (
    unnest_columns,
    document_key,
    nest_columns,
    store,
    materialize_with_ids,
)
from retailmart.llm.kernels import map_batches, iter_text_batches
from retailmart.llm.rarity import count_words, encode_frequency_order
from retailmart.llm.words import WordSpans
from retailmart.operators.joins import filter_not_null, lookup

# The two halves of a 128-bit digest that identifies a word set.
_DIGEST_COLUMNS = ["digest_a", "digest_b"]

_MIN_REDUCTION_FACTOR = 4


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    tiling: TilingStrategy = TilingStrategy(),
) -> DataFrame:
    """Remove near-duplicates of earlier lines from documents (``doc_id``, ``text``).

    Two lines match if their word sets, after ASCII lowercasing, have a Jaccard similarity of at
    least ``threshold``. Lines are ordered by document id and line number, and a removed line can
    still match later ones. The similarity join is exact, with no false negatives.

    Returns every row with the updated ``text``, the original ``n_lines``, ``n_removed_lines`` and
    the zero-based indices in ``removed_lines``. Lines are never truncated, and lines without words
    are always kept. Rows with a null id or text pass through unchanged. Duplicate rows get the same
    result; other rows that share an id are ordered by text hash. Other columns are preserved unless
    an output column has the same name. Empty input returns no rows.
    """
    return unnest_columns(
        _apply_line_removals(documents, threshold, tiling),
        text=F.col("text"),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_removed_lines=F.size("removed"),
        removed_lines=F.col("removed"),
    )


def drop_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    tiling: TilingStrategy = TilingStrategy(),
) -> DataFrame:
    """Like ``remove_similar_lines``, but add no columns and drop rows that lose all their words."""
    deduplicated = _apply_line_removals(documents, threshold, tiling)
    return unnest_columns(deduplicated.filter(~F.col("is_emptied")), text=F.col("text"))


def _apply_line_removals(
    documents: DataFrame, threshold: float, tiling: TilingStrategy
) -> DataFrame:
    removals = (
        find_similar_lines(documents, threshold, tiling)
        .groupBy("key", "filled_lines")
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )
    joined = nest_columns(documents, key=document_key()).join(
        store(removals), "key", "left"
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    return joined.select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(F.size("removed") == F.col("filled_lines"), F.lit(False)).alias(
            "is_emptied"
        ),
    ).withColumn(
        "text",
        F.array_join(F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"),
    )


def find_similar_lines(
    documents: DataFrame, threshold: float, tiling: TilingStrategy
) -> DataFrame:
    """Return the index of every ``line`` that is a near-duplicate of an earlier line.

    Each row includes the document's ``key`` and ``filled_lines``, its number of lines with words.
    """
    similarity = SimilarityConfig(threshold, shingle_words=1)
    documents = filter_not_null(documents, "doc_id", "text").select(
        document_key().alias("key"), "text"
    )
    lines = store(_summarize_lines(documents, similarity))
    position = F.struct("key", "line")
    summary_aggs = [
        F.first(name).alias(name) for name in ("size", "unshared", "prefix", "bitmap")
    ]
    word_sets = materialize_with_ids(
        lines.groupBy(_DIGEST_COLUMNS).agg(
            F.min(position).alias("place"), F.count("*").alias("n"), *summary_aggs
        ),
        "item",
    )
    matched = _find_sets_with_earlier_match(
        word_sets, documents, similarity, tiling
    ).withColumn("matched", F.lit(True))
    duplicate_sets = word_sets.join(matched, "item", "left").filter(
        F.col("matched") | (F.col("n") > 1)
    )
    return (
        lookup(
            lines,
            duplicate_sets.select(*_DIGEST_COLUMNS, "place", "matched"),
            _DIGEST_COLUMNS,
        )
        .filter(F.col("matched") | (position > F.col("place")))
        .select("key", "filled_lines", "line")
    )


def _summarize_lines(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a compact summary of each line that has words, for use in the similarity join."""
    word_counts = documents.sparkSession.sparkContext.broadcast(count_words(documents))

    def summarize(batches: Iterator[pa.RecordBatch]):
        for batch in iter_text_batches(batches):
            words = WordSpans(batch["text"], fold_case=True)
            words_per_line, lines_per_doc = words.lines()
            has_words = words_per_line > 0
            tokens = encode_frequency_order(words.fingerprints, word_counts.value)
            tokens, sizes = ragged.segment_unique(tokens, words_per_line[has_words])
            hashes = ragged.mix64(tokens)
            doc_indices = ragged.owners(lines_per_doc)[has_words]
            yield [
                batch["key"].take(doc_indices),
                ragged.segment_sums(has_words, lines_per_doc)[doc_indices],
                ragged.concat_ranges(0, lines_per_doc)[has_words],
                ragged.segment_sums(hashes, sizes),
                ragged.segment_sums(hashes * hashes + tokens, sizes),
                *prefix_filter.summarize_sets(tokens, sizes, similarity),
            ]

    line_fields = "key struct<doc_id: long, version: long>, filled_lines int, line int"
    schema = (
        f"{line_fields}, digest_a long, digest_b long, {prefix_filter.SUMMARY_SCHEMA}"
    )
    return map_batches(documents, summarize, schema)


def _find_sets_with_earlier_match(
    word_sets: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingStrategy,
) -> DataFrame:
    """Return the ``item`` id of each distinct word set similar to one with an earlier ``place``."""
    members = prefix_filter.explode_prefix_buckets(word_sets, similarity)
    skew_candidates = store(
        members.filter(prefix_filter.may_reach_bucket_size(tiling.items))
    )
    tile_counts = store(
        skew_candidates.groupBy("bucket")
        .agg(tiling.tiles().alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    # Unlike a hash, bucket + tile stays compact in the largest shuffle. Collisions are harmless.
    tile = F.coalesce(tiling.tile(F.col("tiles")), F.lit(0))
    tile_cells = lookup(members, tile_counts, "bucket", "left").withColumn(
        "cell", F.col("bucket") + tile
    )
    groups = store(
        prefix_filter.find_candidate_groups(
            tile_cells.drop("bucket", "tiles"), similarity
        ).distinct()
    )

    skewed_members = lookup(skew_candidates, tile_counts, "bucket", "left_semi")
    candidate_items = groups.select(F.explode("items").alias("item")).union(
        skewed_members.select("item")
    )
    texts = store(
        _get_line_texts(word_sets.join(candidate_items, "item", "left_semi"), documents)
    )
    matched = store(find_later_duplicates(groups, texts, similarity).distinct())
    if tile_counts.isEmpty():
        return matched
    return _add_cross_tile_matches(skewed_members, matched, texts, similarity, tiling)


def _add_cross_tile_matches(
    skewed_members: DataFrame,
    matched: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingStrategy,
) -> DataFrame:
    """Extend ``matched`` with items whose match is in another tile of an oversized bucket."""

    def add_matches(cells: DataFrame) -> DataFrame:
        groups = prefix_filter.find_candidate_groups(
            cells.drop("bucket", "tiles"), similarity
        )
        return store(
            matched.union(find_later_duplicates(groups, texts, similarity)).distinct()
        )

    # Even in a bucket of near-duplicates, the first line of each tile is still unmatched. Compare
    # these with each other while their count keeps shrinking fast enough, so that few have to be
    # compared against their entire bucket.
    previous_count = skewed_members.count()
    while True:
        unmatched = store(skewed_members.join(matched, "item", "left_anti"))
        unmatched_count = unmatched.count()
        if (
            not tiling.items
            < unmatched_count
            <= previous_count // _MIN_REDUCTION_FACTOR
        ):
            break
        tile_counts = unmatched.groupBy("bucket").agg(tiling.tiles().alias("tiles"))
        matched = add_matches(
            tiling.own_cells(lookup(unmatched, tile_counts, "bucket"))
        )
        previous_count = unmatched_count
    skewed_members = skewed_members.join(
        matched.withColumn("is_open", F.lit(False)), "item", "left"
    )
    return add_matches(tiling.cross_cells(skewed_members.fillna({"is_open": True})))


def _get_line_texts(word_sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``item``, ``place`` and ``text`` of each word set's first occurrence."""
    positions_by_doc = word_sets.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_list(F.struct("item", "place")).alias("wanted")
    )
    source_docs = documents.join(positions_by_doc, "key").dropDuplicates(["key"])
    return (
        source_docs.select("wanted", F.split("text", "\n").alias("lines"))
        .select(F.inline("wanted"), "lines")
        .select("item", "place", F.col("lines")[F.col("place.line")].alias("text"))
    )
