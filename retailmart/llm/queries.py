"""Corpus queries that run the operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.buckets import SimilarityConfig
from retailmart.llm.line_dedup import remove_similar_lines
from retailmart.llm.mixing import mix_sources
from retailmart.llm.near_dedup import find_near_duplicate_groups
from retailmart.llm.neighbours import find_nearest_neighbours
from retailmart.llm.packing import pack_pieces
from retailmart.llm.quality import (
    calibrate,
    evaluate_quality,
    materialize_quality_metrics,
)
from retailmart.llm.site_templates import extract_main_text
from retailmart.llm.substrings import remove_repeated_text
from retailmart.llm.tokens import tokenize_pieces
from retailmart.operators.joins import repartition_small_scan

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has too few files to use all cores."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``, a checksum of the token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(documents, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and page-level boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_template_blocks"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document counts and compression ratios, and flag suitability for training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = materialize_quality_metrics(documents)
    return evaluate_quality(metrics, calibrate(metrics))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs (5+ words) and passages (50+ words), keeping the first occurrence."""
    return remove_repeated_text(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def documents_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
