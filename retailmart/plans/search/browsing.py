"""Corpus browsing: document listing and keyword extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.text import title
from retailmart.operators.ranking import (
    score_desc,
    top_k_per_group,
    with_global_row_number,
)
from retailmart.plans.search.index import SearchIndex
from retailmart.sources.documents import doc_id


def list_documents(corpus: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``position`` by path, ``title`` and ``characters``."""
    doc_lengths = corpus.select(
        "path", F.length("text").cast("bigint").alias("characters")
    )
    return with_global_row_number(doc_lengths, "path").select(
        doc_id("path").alias("doc_id"),
        "position",
        title(doc_id("path")).alias("title"),
        "characters",
    )


def extract_keywords(index: SearchIndex, top_k: int = 5) -> DataFrame:
    """Return each document's top terms ranked by TF-IDF weight, breaking ties by term ascending."""
    top_terms = top_k_per_group(
        index.weights(), ["doc"], [score_desc("weight"), "term"], top_k
    )
    return top_terms.select(doc_id("doc").alias("doc_id"), "rank", "term", "weight")
