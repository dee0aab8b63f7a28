"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra columns of any name.

The first stage drops null and empty texts, and no stage truncates long ones. Ties are broken by
the lowest ``doc_id``. The third stage also removes duplicate rows. Documents with a null id keep
their lines, a null source is treated as a separate source, and empty input gives empty output.

Run as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` to write the final sequences.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.frames import store
from retailmart.llm.line_dedup import drop_similar_lines
from retailmart.llm.mixing import get_mixed_documents
from retailmart.llm.near_dedup import drop_near_duplicates
from retailmart.llm.packing import assemble_sequences, pack_pieces
from retailmart.llm.quality import calibrate, drop_low_quality
from retailmart.llm.queries import SEQUENCE_TOKENS, read_table, build_training_pieces
from retailmart.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs, calibrate(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    deduplicated = drop_similar_lines(docs)
    if "n_chars" in docs.columns:
        return deduplicated.withColumn("n_chars", F.length("text").cast("long"))
    return deduplicated


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Repeated documents keep their ids."""
    return get_mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece of token ``ids`` a position in a sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    _, data_dir, output = sys.argv
    assemble_sequences(run(build_session(), data_dir)).write.parquet(output)
