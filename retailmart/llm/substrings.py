"""Deduplicate long text spans in documents, keeping the first occurrence of each."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm import ragged
from retailmart.llm.buckets import SimilarityConfig, TilingStrategy
from retailmart.llm.frames import unnest_columns, document_key, nest_columns, store
from retailmart.llm.kernels import flatten_list_array, make_text_udf
from retailmart.llm.minhash import LshBanding, cluster_texts
from retailmart.llm.passages import WordWindows, find_repeated_windows
from retailmart.llm.words import WordSpans
from retailmart.operators.joins import filter_not_null, lookup

# Unrelated paragraphs share almost no shingles, so short bands give high recall from few hashes.
_FALSE_NEGATIVE_RATE = 1e-4
_SIGNATURE_LENGTH = 80

# The length of one shingle. Shorter lines, such as headings, recur without being copied.
MIN_PARAGRAPH_WORDS = 5

_REMOVAL_SCHEMA = (
    "text string, n_words long, spans array<struct<start: long, end: long>>"
)


def remove_repeated_text(
    documents: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingStrategy = TilingStrategy(),
    min_paragraph_words: int = MIN_PARAGRAPH_WORDS,
) -> DataFrame:
    """Remove duplicate paragraphs and passages from documents (``doc_id``, ``text``).

    Removes the paragraphs of at least ``min_paragraph_words`` words reported by
    ``find_duplicate_paragraphs``. Paragraph matching misses passages that are pasted mid-paragraph
    or rewrapped, so any run of ``min_words`` words that appears verbatim in a document with a
    smaller id is also removed.

    Returns every row with its updated ``text``, ``n_removed_words``, ``n_duplicate_paragraphs`` and
    ``removed_spans`` (half-open code point ranges in the original text). Around a removed span,
    the whitespace on the side with more line breaks is kept.

    Texts are never truncated, and a fully duplicated text becomes empty. Rows with a null id or
    text pass through unchanged. Duplicate rows get identical results, and passages are not matched
    between rows with the same id. Other columns are preserved unless they collide with an output
    column. Empty input returns no rows.
    """
    texts = filter_not_null(documents, "doc_id", "text").select(
        F.col("doc_id").cast("long"), "text"
    )
    duplicate_paragraphs = (
        find_duplicate_paragraphs(texts, min_paragraph_words, similarity, tiling)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("version", "paragraph")).alias("duplicates"))
    )
    duplicates = store(
        duplicate_paragraphs.join(
            find_repeated_windows(texts, min_words), "doc_id", "full"
        )
    )

    keyed_documents = nest_columns(documents, key=document_key()).select("row", "key.*")
    paragraph_indices = F.filter(
        "duplicates", lambda dup: dup["version"] == F.col("version")
    )["paragraph"]
    affected_text = F.when(
        paragraph_indices.isNotNull() | F.col("borrowed").isNotNull(), F.col("row.text")
    )
    removal_result = make_text_udf(
        partial(_remove_repeated_spans, width=min_words), _REMOVAL_SCHEMA
    )(affected_text, paragraph_indices, "borrowed", "novel")
    return unnest_columns(
        lookup(keyed_documents, duplicates, "doc_id", "left").withColumn(
            "cut", removal_result
        ),
        text=F.coalesce("cut.text", "row.text"),
        n_removed_words=F.col("cut.n_words"),
        n_duplicate_paragraphs=F.coalesce(F.array_size(paragraph_indices), F.lit(0)),
        removed_spans=F.col("cut.spans"),
    )


def find_duplicate_paragraphs(
    documents: DataFrame,
    min_words: int = MIN_PARAGRAPH_WORDS,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingStrategy = TilingStrategy(),
) -> DataFrame:
    """Find near-duplicate paragraphs of at least ``min_words`` words, excluding first occurrences.

    Paragraphs are split on line feeds. Those whose MinHash signatures collide in an LSH band are
    compared exactly, and similar pairs are clustered by connected components.

    Returns ``doc_id``, ``version`` (a text hash that breaks ties between rows with the same id) and
    the zero-based ``paragraph`` index. ``first_doc_id`` and ``first_paragraph`` identify the
    cluster's retained paragraph.
    """
    paragraphs = (
        documents.select(document_key().alias("key"), "text")
        .select("key.*", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
        .filter(F.octet_length("text") >= 2 * min_words - 1)
        .select(F.struct("doc_id", "version", "paragraph").alias("key"), "text")
    )
    banding = LshBanding.tuned(
        similarity.threshold, _FALSE_NEGATIVE_RATE, _SIGNATURE_LENGTH
    )
    clustered = cluster_texts(paragraphs, similarity, banding, tiling, min_words)
    clustered = clustered.filter(F.col("n_shingles") > 0)
    first_occurrences = clustered.groupBy("cluster").agg(
        F.min("key").alias("first"), F.count("*").alias("n")
    )
    return (
        lookup(clustered, first_occurrences.filter(F.col("n") > 1), "cluster")
        .filter(F.col("key") > F.col("first"))
        .select(
            "key.*",
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.paragraph").alias("first_paragraph"),
        )
    )


def _remove_repeated_spans(
    texts: pa.Array,
    paragraphs: pa.Array,
    borrowed: pa.Array,
    novel: pa.Array,
    width: int,
):
    """Return the deduplicated texts (null if unchanged), removed word counts and removed spans."""
    words = WordSpans(texts)
    words_per_line, lines_per_text = words.lines()
    paragraph_indices, paragraph_counts = flatten_list_array(paragraphs)
    duplicate_lines = paragraph_indices + np.repeat(
        ragged.offsets(lines_per_text)[:-1], paragraph_counts
    )
    line_starts = ragged.offsets(words_per_line)
    window_starts = WordWindows(words, width).repeated(borrowed, novel)
    is_removed = ragged.coverage_mask(
        np.concatenate([line_starts[duplicate_lines], window_starts]),
        np.concatenate([line_starts[duplicate_lines + 1], window_starts + width]),
        len(words.starts),
    )

    text_indices = ragged.owners(words.per_text)
    is_run_start = ragged.run_start_mask(is_removed, text_indices)
    is_span_start = is_removed & is_run_start
    is_span_end = is_removed & np.roll(is_run_start, -1)
    byte_spans = [[] for _ in words.texts]
    for text_idx, start, end in zip(
        text_indices[is_span_start],
        words.starts[is_span_start],
        words.ends[is_span_end],
    ):
        text_offset = words.text_starts[text_idx]
        byte_spans[text_idx].append((start - text_offset, end - text_offset))
    cleaned_texts, char_spans = zip(*map(_without, words.texts, byte_spans))
    return cleaned_texts, ragged.segment_sums(is_removed, words.per_text), char_spans


def _without(
    text: bytes, cuts: list[tuple[int, int]]
) -> tuple[str | None, list[tuple[int, int]]]:
    """Remove the byte ranges in ``cuts``, returning the new text and the ranges in code points."""
    if not cuts:
        return None, []
    bounds = [0, *(offset for span in cuts for offset in span), len(text)]
    segments = [text[start:end] for start, end in zip(bounds, bounds[1:])]
    char_ends = np.cumsum(
        [len(segment.decode(errors="replace")) for segment in segments]
    ).tolist()

    output_parts = [segments[0]] if segments[0].strip() else []
    for segment in segments[2::2]:
        if content := segment.lstrip():
            if output_parts:
                prev_content = output_parts[-1].rstrip()
                separators = (
                    output_parts.pop()[len(prev_content) :],
                    segment[: -len(content)],
                )
                output_parts += [
                    prev_content,
                    max(separators, key=lambda sep: sep.count(b"\n")),
                ]
            output_parts.append(content)
    cleaned_text = (
        b"".join(output_parts)
        if segments[-1].strip()
        else b"".join(output_parts).rstrip()
    )
    return cleaned_text.decode(errors="replace"), list(
        zip(char_ends[::2], char_ends[1::2])
    )
