"""Search jobs that run on the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import instant, utc
from retailmart.plans.search import (
    browsing,
    related,
    retrieval,
    semantic,
    spelling,
    topics,
)
from retailmart.plans.search.index import (
    SearchIndex,
    index_raw_documents,
    count_terms,
    vocabulary,
)
from retailmart.sources.documents import build_corpus, doc_id
from retailmart.sources.raw import read_raw
from retailmart.workspace import materialize, scratch_path

# Documents modified at or after this time are indexed by an incremental refresh.
FIRST_BUILD_AT = utc("2025-04-01")


def doc_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searchable documents in corpus order."""
    return browsing.list_documents(_load_corpus(spark, data_dir))


def tfidf_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the index, and return the TF-IDF weight of each term in each document."""
    postings = _index(spark, data_dir).postings
    return postings.select(
        doc_id("path").alias("doc_id"), "term", "term_count", "weight"
    )


def tfidf_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the older documents, upsert the newer ones, and return per-document statistics."""
    files = read_raw(spark, data_dir, "doc_files")
    is_initial_load = F.col("modified_at") < instant(FIRST_BUILD_AT)
    stop_words = read_raw(spark, data_dir, "stop_words")
    root = scratch_path(spark, "index")
    SearchIndex.build(build_corpus(files.filter(is_initial_load)), stop_words, root)
    refreshed = SearchIndex.refresh(build_corpus(files.filter(~is_initial_load)), root)
    return refreshed.describe().select(
        doc_id("path").alias("doc_id"), "added", "terms", "norm"
    )


def search_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term with its document frequency, total occurrences and IDF."""
    corpus = _load_corpus(spark, data_dir)
    counts = count_terms(corpus, "path", read_raw(spark, data_dir, "stop_words"))
    return vocabulary(counts, corpus.count())


def search_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the limits on query length and result count."""
    validated = retrieval.validate_requests(
        read_raw(spark, data_dir, "search_requests")
    )
    return validated.select("request_id", "outcome", "effective_k")


def doc_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked documents with titles and snippets for each valid request."""
    requests = read_raw(spark, data_dir, "search_requests")
    stop_words = read_raw(spark, data_dir, "stop_words")
    root = scratch_path(spark, "index")
    return retrieval.run_search(
        _load_corpus(spark, data_dir), requests, root, stop_words
    )


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search queries that match no documents."""
    stop_words = read_raw(spark, data_dir, "stop_words")
    vocab = (
        count_terms(_load_corpus(spark, data_dir), "path", stop_words)
        .select("term")
        .distinct()
    )
    return retrieval.find_unanswered_queries(
        read_raw(spark, data_dir, "search_requests"), vocab, stop_words
    )


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely vocabulary term for each out-of-vocabulary word in the requests."""
    vocab = materialize(search_vocabulary(spark, data_dir))
    requests = read_raw(spark, data_dir, "search_requests")
    return spelling.suggest_spellings(
        requests, vocab, read_raw(spark, data_dir, "stop_words")
    )


def doc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five terms by TF-IDF weight."""
    return browsing.extract_keywords(_index(spark, data_dir))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three similar documents for each document."""
    return related.find_related_documents(_index(spark, data_dir))


def doc_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents into twelve topics."""
    return topics.cluster_topics(_index(spark, data_dir))


def semantic_doc_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nearest documents by embedding that contain none of its terms."""
    index = _index(spark, data_dir)
    requests = read_raw(spark, data_dir, "search_requests")
    return semantic.search_by_embedding(
        index, semantic.train_term_embeddings(index), requests
    )


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_corpus(read_raw(spark, data_dir, "doc_files"))


def _index(spark: SparkSession, data_dir: str) -> SearchIndex:
    return index_raw_documents(spark, data_dir, scratch_path(spark, "index"))
