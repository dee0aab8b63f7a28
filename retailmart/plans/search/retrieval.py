"""Batch keyword search. Queries are deduplicated so that each distinct query runs only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.text import extract_snippet, title
from retailmart.operators.joins import lookup
from retailmart.operators.ranking import score_desc, top_k_per_group
from retailmart.operators.similarity import ENTRIES_PER_TASK, find_top_matches
from retailmart.plans.search.index import SearchIndex, count_terms
from retailmart.sources.documents import doc_id, load_english_stop_words, read_corpus
from retailmart.workspace import run_in_parallel, materialize

# Request limits: the minimum query length, and the default and maximum number of results.
MIN_QUERY_LENGTH = 2
DEFAULT_RESULTS = 3
MAX_RESULTS = 10


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` and, for valid requests, the result limit ``effective_k``."""
    requested_k = F.coalesce("k", F.lit(DEFAULT_RESULTS))
    outcome = (
        F.when(F.col("q").isNull(), "missing_query")
        .when(F.length("q") < MIN_QUERY_LENGTH, "short_query")
        .when(~requested_k.between(1, MAX_RESULTS), "bad_k")
        .otherwise("ok")
    )
    return requests.withColumn("outcome", outcome).withColumn(
        "effective_k", F.when(F.col("outcome") == "ok", requested_k)
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return valid requests with the lowercased query ``text`` and its hash key ``query``."""
    valid_requests = (
        validate_requests(requests)
        .filter(F.col("outcome") == "ok")
        .withColumn("text", F.lower("q"))
    )
    return valid_requests.withColumn(
        "query", F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    )


def get_distinct_queries(valid_requests: DataFrame) -> DataFrame:
    """Return each distinct ``query`` with its largest requested result count as ``depth``."""
    return materialize(
        valid_requests.groupBy("query", "text").agg(F.max("effective_k").alias("depth"))
    )


def join_results_to_requests(
    valid_requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each valid request to the top ``effective_k`` results for its query."""
    within_limit = F.col("rank") <= F.col("effective_k")
    request_limits = valid_requests.select("request_id", "query", "effective_k")
    return lookup(request_limits, results, "query", where=within_limit)


def run_search(
    corpus: DataFrame | str,
    requests: DataFrame,
    index_root: str,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Index a corpus or a folder of Markdown files once, then run ``search`` for all requests."""
    spark = requests.sparkSession
    if isinstance(corpus, str):
        corpus = read_corpus(spark, corpus)
    if stop_words is None:
        stop_words = load_english_stop_words(spark)
    return search(SearchIndex.build(corpus, stop_words, index_root), corpus, requests)


def search(index: SearchIndex, corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top k documents for each valid request (``request_id``, ``q``, ``k``).

    Results are padded in path order with documents that share no term with the query and score 0.
    Returns ``request_id``, ``rank``, ``doc_id``, ``title``, ``score`` and ``snippet``. The snippet
    is null if the document was removed from the corpus after indexing.
    """
    valid_requests = get_valid_requests(requests)
    # The first k paths are enough padding: m hits leave k - m slots, and at most m of those paths
    # are hits.
    queries, first_documents = run_in_parallel(
        requests.sparkSession,
        lambda: get_distinct_queries(valid_requests),
        lambda: index.documents.orderBy("path").take(MAX_RESULTS),
    )
    first_paths = F.lit([row.path for row in first_documents]).cast("array<string>")
    padding = queries.select("query", F.explode(first_paths).alias("doc"))
    scores = (
        _retrieve_top_k(index, queries, MAX_RESULTS)
        .drop("rank")
        .unionByName(padding.withColumn("score", F.lit(0.0)))
        .repartition("query")
        .groupBy("query", F.col("doc").alias("path"))
        .agg(F.max("score").alias("score"))
    )
    ranked = top_k_per_group(
        scores, ["query"], [score_desc("score"), "path"], MAX_RESULTS
    )
    top_results = ranked.join(queries, "query").filter(F.col("rank") <= F.col("depth"))
    results = lookup(
        top_results.withColumnRenamed("text", "phrase"), corpus, "path", "left"
    ).select(
        "query",
        "rank",
        doc_id("path").alias("doc_id"),
        title(doc_id("path")).alias("title"),
        "score",
        extract_snippet("text", "phrase").alias("snippet"),
    )
    return join_results_to_requests(valid_requests, results).drop(
        "query", "effective_k"
    )


def search_text(
    index: SearchIndex, corpus: DataFrame, query: str, k: int = DEFAULT_RESULTS
) -> DataFrame:
    """Return one query's results in rank order. Raises ``ValueError`` for an invalid query or k."""
    if len(query) < MIN_QUERY_LENGTH:
        raise ValueError(f"A query needs at least {MIN_QUERY_LENGTH} characters")
    if not 1 <= k <= MAX_RESULTS:
        raise ValueError(f"k must be from 1 to {MAX_RESULTS}")
    request = corpus.sparkSession.range(1).select("id", F.lit(query), F.lit(k))
    results = search(index, corpus, request.toDF("request_id", "q", "k"))
    return results.drop("request_id").orderBy("rank")


def get_best_matches(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Return each valid request's top ``doc_id`` and ``score``, or null and 0 if none matches."""
    valid_requests = get_valid_requests(requests)
    best_matches = _retrieve_top_k(
        index, valid_requests.select("query", "text").distinct(), 1
    )
    return lookup(valid_requests, best_matches, "query", "left").select(
        "request_id",
        doc_id("doc").alias("doc_id"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def find_unanswered_queries(
    requests: DataFrame, known_terms: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return valid queries that contain no known ``term``, which indicate documentation gaps."""
    queries = (
        get_valid_requests(requests)
        .groupBy(F.trim("text").alias("text"))
        .agg(
            F.count("*").alias("requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )
    term_flags = known_terms.select("term", F.lit(True).alias("known"))
    match_counts = (
        lookup(count_terms(queries, "text", stop_words), term_flags, "term", "left")
        .groupBy("text")
        .agg(F.count("known").alias("matches"))
    )
    reason = F.when(F.col("matches").isNull(), "no_terms").otherwise("unknown_terms")
    return (
        queries.join(match_counts, "text", "left")
        .filter(F.coalesce("matches", F.lit(0)) == 0)
        .withColumns({"query": F.col("text"), "reason": reason})
        .select("query", "reason", "requests", "first_at", "last_at")
    )


def _retrieve_top_k(index: SearchIndex, queries: DataFrame, k: int) -> DataFrame:
    vectors = materialize(index.weigh_queries(queries))
    postings, num_postings = index.postings_for(vectors)
    return find_top_matches(
        vectors, postings, k, shards=num_postings // ENTRIES_PER_TASK + 1
    )
