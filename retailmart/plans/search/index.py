"""TF-IDF inverted index over the document corpus.

A term's weight in a text is its count times ``idf = ln((1 + N) / (1 + df)) + 1``, where N is the
corpus size and df is the number of documents containing the term. Each text's vector is then
L2-normalized, so the dot product of two vectors is their cosine similarity.
"""

from dataclasses import dataclass, fields
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.functions.text import extract_terms
from retailmart.operators.joins import lookup, prune_by_key_ranges
from retailmart.sources.documents import build_corpus
from retailmart.sources.files import Location
from retailmart.sources.manifests import commit_manifest, read_latest_manifest
from retailmart.sources.raw import read_raw
from retailmart.sources.tables import Table, publish
from retailmart.workspace import run_in_parallel, materialize, scratch_scope

# Maximum number of postings ranges a search scans. Within this limit, each term gets its own range.
_TERM_RANGE_PARTITIONS = 16


def count_terms(texts: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """Tokenize ``text`` and return ``term`` and ``term_count`` per key, excluding stop words."""
    # Shuffling whole texts is cheaper than shuffling their tokens, and balances tokenization.
    tokens = texts.repartition(key).select(
        key, F.explode(extract_terms("text")).alias("term")
    )
    return (
        tokens.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
        .groupBy(key, "term")
        .agg(F.count("*").alias("term_count"))
    )


def vocabulary(counts: DataFrame, corpus_size: int) -> DataFrame:
    """Return each ``term`` with its document frequency ``df``, ``occurrences`` and ``idf``."""
    return (
        counts.groupBy("term")
        .agg(F.count("*").alias("df"), F.sum("term_count").alias("occurrences"))
        .withColumn("idf", F.log((1 + corpus_size) / (1 + F.col("df"))) + 1)
    )


def compute_tfidf_weights(counts: DataFrame, key: str, vocab: DataFrame) -> DataFrame:
    """Add the L2-normalized ``weight`` and the text's ``norm``. Drop out-of-vocabulary terms."""
    with_idf = lookup(counts, vocab.select("term", "idf"), "term")
    raw_weights = with_idf.withColumn(
        "weight", F.col("term_count") * F.col("idf")
    ).drop("idf")
    return l2_normalize(raw_weights, key)


def l2_normalize(weights: DataFrame, key: str) -> DataFrame:
    """Divide each key's ``weight`` values by their L2 norm, which is added as ``norm``."""
    # Sum in a deterministic order so that identical texts get exactly the same weights.
    key_window = (
        Window.partitionBy(key)
        .orderBy("weight")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(key_window))
    return weights.withColumn("norm", norm).withColumn(
        "weight", F.col("weight") / F.col("norm")
    )


@dataclass(frozen=True)
class SearchIndex:
    """An immutable release of a stored index. Its tables are published atomically.

    ``documents`` has each ``path`` and whether this release ``added`` it. ``postings`` has
    ``path``, ``term``, ``term_count``, ``weight`` and the document's ``norm``. Postings are stored
    sorted by term, so a search scans only the ranges that contain its query terms.
    """

    documents: DataFrame
    stop_words: DataFrame
    vocabulary: DataFrame
    postings: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest release at ``root``."""
        manifest = read_latest_manifest(Location(spark.sparkContext, root))
        if not manifest:
            raise FileNotFoundError(f"No search index has been published at {root}")
        release_dir = f"{root}/{manifest['release']}"
        return cls(
            *(
                Table(spark, f"{release_dir}/{field.name}").read()
                for field in fields(cls)
            )
        )

    @classmethod
    def build(cls, corpus: DataFrame, stop_words: DataFrame, root: str) -> Self:
        """Index a corpus of (``path``, ``text``) and publish it, replacing any existing index."""
        documents = corpus.select("path", F.lit(True).alias("added"))
        return cls._release(
            documents, count_terms(corpus, "path", stop_words), stop_words, root
        )

    @classmethod
    def refresh(cls, updates: DataFrame, root: str) -> Self:
        """Upsert new or revised documents, with the same result as a full rebuild.

        Every weight depends on the whole corpus, so all weights are recomputed. Stored term counts
        are reused, so the text of previously indexed documents is not needed.
        """
        previous = cls.open(updates.sparkSession, root)
        added = materialize(updates.select("path", F.lit(True).alias("added")))
        retained = previous.documents.join(added, "path", "left_anti").withColumn(
            "added", F.lit(False)
        )
        counts = count_terms(updates, "path", previous.stop_words)
        retained_counts = previous.postings.select(counts.columns).join(
            added, "path", "left_anti"
        )
        return cls._release(
            retained.unionByName(added),
            retained_counts.unionByName(counts),
            previous.stop_words,
            root,
        )

    @classmethod
    def _release(
        cls, documents: DataFrame, counts: DataFrame, stop_words: DataFrame, root: str
    ) -> Self:
        spark = documents.sparkSession
        location = Location(spark.sparkContext, root)
        version = read_latest_manifest(location).get("version", 0) + 1
        release = f"releases/{uuid4().hex}"
        release_dir = f"{root}/{release}"

        with scratch_scope(spark):
            materialized_counts, corpus_size, published_docs, published_stop_words = (
                run_in_parallel(
                    spark,
                    lambda: materialize(counts),
                    documents.count,
                    lambda: publish(documents, f"{release_dir}/documents"),
                    lambda: publish(stop_words, f"{release_dir}/stop_words"),
                )
            )
            vocab = publish(
                vocabulary(materialized_counts, corpus_size),
                f"{release_dir}/vocabulary",
            )
            weights = compute_tfidf_weights(materialized_counts, "path", vocab)
            postings = publish(weights, f"{release_dir}/postings", sorted_by="term")
        commit_manifest(location, {"version": version, "release": release})
        return cls(published_docs, published_stop_words, vocab, postings)

    def weights(self) -> DataFrame:
        """Return document vectors as (``doc``, ``term``, ``weight``), where ``doc`` is the path."""
        return self.postings.select(F.col("path").alias("doc"), "term", "weight")

    def weigh_queries(self, queries: DataFrame) -> DataFrame:
        """Convert (``query``, ``text``) to TF-IDF vectors of (``query``, ``term``, ``weight``)."""
        counts = count_terms(queries, "query", self.stop_words)
        return compute_tfidf_weights(counts, "query", self.vocabulary).select(
            "query", "term", "weight"
        )

    def postings_for(self, query_vectors: DataFrame) -> tuple[DataFrame, int]:
        """Return the ``weights`` rows for terms in materialized query vectors, and their count."""
        query_terms = materialize(
            self.vocabulary.join(query_vectors, "term", "left_semi")
        )
        pruned_postings, posting_count = run_in_parallel(
            query_vectors.sparkSession,
            lambda: prune_by_key_ranges(
                self.weights(), query_terms, "term", _TERM_RANGE_PARTITIONS
            ),
            lambda: query_terms.agg(F.sum("df")).first()[0],
        )
        return (
            lookup(pruned_postings, query_terms, "term", "left_semi"),
            posting_count or 0,
        )

    def describe(self) -> DataFrame:
        """Return each document with its number of distinct ``terms`` and its ``norm``."""
        doc_stats = self.postings.groupBy("path").agg(
            F.count("*").alias("terms"), F.max("norm").alias("norm")
        )
        return self.documents.join(doc_stats, "path", "left").fillna(0)


def index_raw_documents(spark: SparkSession, data_dir: str, root: str) -> SearchIndex:
    """Build the index at ``root`` from the raw document and stop word tables."""
    corpus = build_corpus(read_raw(spark, data_dir, "doc_files"))
    return SearchIndex.build(corpus, read_raw(spark, data_dir, "stop_words"), root)
