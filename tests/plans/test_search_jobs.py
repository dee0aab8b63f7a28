"""Tests for directory search, index refresh, topic clustering and semantic search."""

from collections import Counter, defaultdict
from math import hypot
from os.path import commonprefix
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.plans.search import (
    queries,
    related,
    retrieval,
    semantic,
    spelling,
    sql,
    topics,
)
from retailmart.plans.search.index import SearchIndex, index_raw_documents
from retailmart.sources.raw import read_raw
from retailmart.workspace import materialize
from tests.support import (
    assert_equal_rows,
    assert_rows,
    configured,
    data_dir,
    connect_duckdb,
    create_df,
    get_pushed_filters,
    collect_sorted_rows,
    measure_shuffle_bytes,
    stopping_before_commit,
    watching_writes,
)

REQUESTS_SCHEMA = "request_id bigint, q string, k int"
NOTES = {
    "disk_full.md": "The disk is full. Free the volume and prune snapshots.",
    "volume.md": "Grow the volume, or prune old snapshots.",
    "refunds.md": "A refund returns the payment to the card.",
    "payments.md": "Each payment charges a card.",
}


def create_corpus_df(spark, texts):
    return create_df(spark, "path string, text string", texts.items())


def build_index(spark, texts, root):
    stop_words = create_df(spark, "word string", zip(["the", "is", "and", "or", "to"]))
    return SearchIndex.build(create_corpus_df(spark, texts), stop_words, str(root))


def test_directory_search_skips_invalid_requests(spark, tmp_path):
    for name, text in NOTES.items():
        (tmp_path / name).write_text(text)
    requests = create_df(
        spark,
        REQUESTS_SCHEMA,
        [(1, "DISK", 2), (2, "x", 1), (3, "disk", 11), (4, "the", 1)],
    )
    results = collect_sorted_rows(
        retrieval.run_search(str(tmp_path), requests, f"{tmp_path}/index")
    )
    assert [(*row[:4], row[4] > 0, row[5]) for row in results] == [
        (1, 1, "disk_full", "Disk Full", True, NOTES["disk_full.md"]),
        (1, 2, "payments", "Payments", False, NOTES["payments.md"]),
        (4, 1, "disk_full", "Disk Full", False, NOTES["disk_full.md"]),
    ]


def test_search_text_validates_arguments_and_caps_results_at_corpus_size(
    spark, tmp_path
):
    index = build_index(spark, NOTES, tmp_path)
    corpus_df = create_corpus_df(spark, NOTES)
    results = retrieval.search_text(index, corpus_df, "card payment", k=10).collect()
    assert [row.doc_id for row in results] == [
        "payments",
        "refunds",
        "disk_full",
        "volume",
    ]
    for query, k in [("x", 3), ("disk", 0), ("disk", 11)]:
        with pytest.raises(ValueError):
            retrieval.search_text(index, corpus_df, query, k)


def test_single_term_search_pushes_down_filter_for_file_skipping(spark, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index = build_index(spark, NOTES, tmp_path)
        plans = []
    postings_by_file = index.postings.groupBy("_metadata.file_path")
    range_checks = collect_sorted_rows(
        postings_by_file.agg(F.lit("disk").between(F.min("term"), F.max("term")))
    )
    assert sorted(in_range for _, in_range in range_checks) == [
        False,
        False,
        False,
        True,
    ]
    with watching_writes(plans.append):
        retrieval.search_text(index, create_corpus_df(spark, NOTES), "disk")
    (pushed_filters,) = get_pushed_filters(
        [plan for plan in plans if "/postings/" in plan], "path"
    )
    assert "GreaterThanOrEqual(term,disk),LessThanOrEqual(term,disk)" in pushed_filters


def test_index_refresh_is_atomic_and_matches_full_rebuild(spark, tmp_path):
    root = f"{tmp_path}/live"
    upserts = {"volume.md": "A revised disk note", "empty.md": ""}
    old_postings = collect_sorted_rows(build_index(spark, NOTES, root).postings)
    with stopping_before_commit("live"):
        SearchIndex.refresh(create_corpus_df(spark, upserts), root)
    assert_rows(SearchIndex.open(spark, root).postings, old_postings)

    rebuilt = build_index(spark, NOTES | upserts, tmp_path / "rebuilt")
    for _ in range(2):
        SearchIndex.refresh(create_corpus_df(spark, upserts), root)
        refreshed = SearchIndex.open(spark, root)
        assert_rows(refreshed.postings, collect_sorted_rows(rebuilt.postings))
        assert_rows(refreshed.vocabulary, collect_sorted_rows(rebuilt.vocabulary))
        assert_rows(
            refreshed.documents, [(path, path in upserts) for path in NOTES | upserts]
        )


def is_one_edit_apart(a, b):
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] in (b, b[1:]) or b in (b[:1] + a, a[:2][::-1] + a[2:])


def test_spelling_suggestions_match_brute_force(spark, folder):
    def run_reference_query(statement):
        return (
            connect_duckdb(folder)
            .sql(f"WITH {sql.SCORED_REQUESTS} {statement}")
            .fetchall()
        )

    doc_freqs = dict(
        run_reference_query("SELECT term, df FROM vocabulary ORDER BY df DESC, term")
    )
    expected = []
    for term, request_count in run_reference_query(
        "SELECT term, count(*) FROM request_counts GROUP BY 1"
    ):
        if term not in doc_freqs:
            suggestion = next(
                (
                    candidate
                    for candidate in doc_freqs
                    if is_one_edit_apart(term, candidate)
                ),
                None,
            )
            expected.append(
                (term, request_count, suggestion, doc_freqs.get(suggestion))
            )
    assert_rows(queries.search_spelling_suggestions(spark, folder), expected)


def test_corrects_each_single_edit_typo(spark, tmp_path):
    index = build_index(spark, NOTES, tmp_path)
    expected = dict.fromkeys(["dsk", "disks", "dísk", "idsk", "diks"], "disk") | {
        "desks": None
    }
    requests = create_df(
        spark, REQUESTS_SCHEMA, [(1, " ".join(["disk", *expected]), 3)]
    )
    result_df = spelling.suggest_spellings(requests, index.vocabulary, index.stop_words)
    assert_rows(result_df.select("term", "suggestion"), expected.items())


def test_semantic_search_finds_relevant_document_without_query_term(spark, tmp_path):
    index = build_index(spark, NOTES, tmp_path)
    requests = create_df(
        spark, REQUESTS_SCHEMA, [(1, "disk", 3), (2, "Refund", 3), (3, "unheard", 3)]
    )
    result_df = semantic.search_by_embedding(
        index, semantic.train_term_embeddings(index), requests
    )
    assert_rows(
        result_df.select("request_id", "doc_id"), [(1, "volume"), (2, "payments")]
    )


def test_lowest_weight_term_contributes_to_embeddings(spark, tmp_path):
    frequent_terms = " ".join(f"word{number}" for number in range(12))
    texts = {
        "a.md": f"{frequent_terms} " * 3 + "bridge",
        "b.md": frequent_terms,
        "c.md": "bridge",
        "d.md": "other",
    }
    index = build_index(spark, texts, tmp_path)
    requests = create_df(spark, REQUESTS_SCHEMA, [(1, "word0", 3)])
    result_df = semantic.search_by_embedding(
        index, semantic.train_term_embeddings(index), requests
    )
    assert_rows(result_df.select("doc_id"), [("c",)])


def test_semantic_results_are_ranked_and_exclude_keyword_hits(spark, folder):
    sql_prefix = f"WITH {sql.SCORED_REQUESTS} SELECT request_id"
    keyword_hits = set(
        connect_duckdb(folder).sql(f"{sql_prefix}, doc_id FROM hits").fetchall()
    )
    k_by_request = dict(
        connect_duckdb(folder).sql(f"{sql_prefix}, k FROM requests").fetchall()
    )
    scores_by_request = defaultdict(list)
    for request_id, rank, doc, _, score in collect_sorted_rows(
        queries.semantic_doc_search(spark, folder)
    ):
        scores_by_request[request_id].append(round(score, 9))
        assert rank == len(scores_by_request[request_id]) <= k_by_request[request_id]
        assert (request_id, doc) not in keyword_hits and 0 < round(score, 9) <= 1
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_request.values()
    )


def test_semantic_search_recalls_documents_with_held_out_topic_term(spark, tmp_path):
    rng, topic_ids = Random(0), range(10)

    def text(topic_id, named):
        words = [f"s{topic_id}w{rng.randrange(12)}" for _ in range(8)]
        noise = [f"noise{rng.randrange(40)}" for _ in range(12)]
        return " ".join(words + noise + [f"subject{topic_id}"] * named)

    texts = {
        f"{topic_id}_{n}.md": text(topic_id, named=n >= 3)
        for topic_id in topic_ids
        for n in range(10)
    }
    index = build_index(spark, texts, tmp_path)
    requests = create_df(
        spark,
        REQUESTS_SCHEMA,
        [(topic_id, f"subject{topic_id}", 3) for topic_id in topic_ids],
    )
    results = semantic.search_by_embedding(
        index, semantic.train_term_embeddings(index), requests
    ).collect()
    assert (
        sum(row.doc_id.startswith(f"{row.request_id}_") for row in results) >= 0.9 * 30
    )


def brute_force_semantic_search(index, term_embeddings, requests):
    """Yield the exact top-k results for each request by scoring every document."""
    term_vectors = {row.term: np.array(row.vector) for row in term_embeddings.collect()}

    def compute_embeddings(weights_df):
        sums, terms = defaultdict(float), defaultdict(set)
        for key, term, weight in weights_df.collect():
            sums[key] += weight * term_vectors[term]
            terms[key].add(term)
        return {
            key: (sums[key] / np.linalg.norm(sums[key]), terms[key]) for key in sums
        }

    valid_df = retrieval.get_valid_requests(requests)
    query_embeddings = compute_embeddings(
        index.weigh_queries(valid_df.select("query", "text").distinct())
    )
    doc_embeddings = compute_embeddings(index.weights())
    paths = sorted(doc_embeddings)
    doc_vectors = np.array([doc_embeddings[path][0] for path in paths])
    for request_id, query, k in valid_df.select(
        "request_id", "query", "effective_k"
    ).collect():
        if query in query_embeddings:
            query_vector, query_terms = query_embeddings[query]
            scores = doc_vectors @ query_vector
            order = np.argsort(-scores.round(9), kind="stable")
            eligible = (
                n
                for n in order
                if scores[n] > 1e-6
                and query_terms.isdisjoint(doc_embeddings[paths[n]][1])
            )
            for rank, n in zip(range(1, k + 1), eligible):
                yield request_id, rank, paths[n].removesuffix(".md"), float(scores[n])


@pytest.mark.parametrize(("size", "tile_side"), [("sf0.1", 700), ("sf0.001", 2)])
def test_semantic_search_returns_exact_nearest_neighbors(
    spark, tmp_path, monkeypatch, size, tile_side
):
    index = index_raw_documents(spark, data_dir(size), str(tmp_path))
    requests = read_raw(spark, data_dir(size), "search_requests")
    inputs = index, semantic.train_term_embeddings(index), requests
    expected = list(brute_force_semantic_search(*inputs))
    assert_rows(semantic.search_by_embedding(*inputs).drop("title"), expected)
    monkeypatch.setattr(semantic, "_TILE_SIDE", tile_side)
    assert_rows(semantic.search_by_embedding(*inputs).drop("title"), expected)


def test_smaller_tiles_keep_shuffle_size_bounded_and_preserve_tie_breaking(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    texts = {
        f"{n}.md": " ".join(f"w{rng.randrange(300)}" for _ in range(9))
        for n in range(300)
    }
    index = build_index(
        spark, texts | {f"copy{n}.md": "w1 w2 w3" for n in range(200)}, tmp_path
    )
    requests = create_df(spark, REQUESTS_SCHEMA, [(n, f"w{n}", 10) for n in range(300)])
    inputs = (index, semantic.train_term_embeddings(index), requests)
    results = []

    def search():
        results.append(materialize(semantic.search_by_embedding(*inputs)))

    baseline_shuffle_bytes = measure_shuffle_bytes(spark, search)
    monkeypatch.setattr(semantic, "_TILE_SIDE", 20)
    assert 0 < measure_shuffle_bytes(spark, search) < 1.5 * baseline_shuffle_bytes
    assert_rows(results[1], collect_sorted_rows(results[0]))


def get_document_vectors(folder):
    vectors = defaultdict(dict)
    for doc, term, _, weight in (
        connect_duckdb(folder).sql(sql.TFIDF_INDEX_BUILD).fetchall()
    ):
        vectors[doc][term] = weight
    return vectors


def assert_related_documents_precision_and_recall(spark, folder):
    expected = connect_duckdb(folder).sql(sql.BEST_RELATED_DOCUMENTS).fetchall()
    vectors = get_document_vectors(folder)
    cutoff_scores = {
        doc: score for doc, _, _, score in sorted(expected, key=lambda row: row[2])
    }
    neighbors_by_doc, hit_count = defaultdict(list), 0
    actual = collect_sorted_rows(queries.related_documents(spark, folder))
    for doc, neighbor, rank, score in sorted(
        actual, key=lambda row: (-round(row[3], 9), row[1])
    ):
        neighbors_by_doc[doc].append(neighbor)
        assert (
            rank == len(set(neighbors_by_doc[doc])) <= 3
            and doc != neighbor
            and score >= 0.3
        )
        products = (
            weight * vectors[neighbor].get(term, 0)
            for term, weight in vectors[doc].items()
        )
        assert score == pytest.approx(sum(products))
        hit_count += score >= cutoff_scores[doc] - 1e-9
    assert hit_count >= 0.95 * len(expected)


def test_related_documents_on_small_and_edge_case_corpora(spark, folder):
    assert_related_documents_precision_and_recall(spark, folder)


def test_related_documents_on_large_corpus(spark):
    assert_related_documents_precision_and_recall(spark, data_dir("sf0.1"))


def test_related_document_candidate_pairs_scale_linearly(spark):
    def count_candidate_pairs(num_documents):
        rng = Random(0)
        rows = [
            (
                n,
                [
                    (f"t{int(300 ** rng.random())}", rng.random(), True)
                    for _ in range(8)
                ],
            )
            for n in range(num_documents)
        ]
        entries_type = "array<struct<term: string, weight: double, is_shared: boolean>>"
        return related.find_candidate_pairs(
            create_df(spark, f"original long, entries {entries_type}", rows)
        ).count()

    assert count_candidate_pairs(8000) < 14 * count_candidate_pairs(800)


def compute_centroid_similarities(vectors, topic_by_doc):
    centroids = defaultdict(Counter)
    for doc, vector in vectors.items():
        centroids[topic_by_doc[doc]].update(vector)
    for doc, vector in vectors.items():
        centroid = centroids[topic_by_doc[doc]]
        dot_product = sum(weight * centroid[term] for term, weight in vector.items())
        yield doc, topic_by_doc[doc], dot_product / hypot(*centroid.values())


def test_topic_clusters_report_centroid_similarity_and_group_duplicates(spark, folder):
    vectors = get_document_vectors(folder)
    rows = collect_sorted_rows(queries.doc_topic_clusters(spark, folder))
    topic_by_doc = {doc: topic for doc, topic, _ in rows}
    assert_equal_rows(rows, compute_centroid_similarities(vectors, topic_by_doc))
    assert set(topic_by_doc.values()) <= set(range(12))
    assert (
        len({topic for doc, topic in topic_by_doc.items() if doc.startswith("copy ")})
        <= 1
    )


def test_topic_clusters_are_non_empty_and_outperform_random_assignment(spark):
    folder, rng = data_dir("sf0.01"), Random(0)
    vectors = get_document_vectors(folder)
    rows = collect_sorted_rows(queries.doc_topic_clusters(spark, folder))
    random_baseline = compute_centroid_similarities(
        vectors, {doc: rng.randrange(12) for doc in sorted(vectors)}
    )
    assert {topic for _, topic, _ in rows} == set(range(12))
    assert fmean(row[2] for row in rows) >= 1.3 * fmean(
        row[2] for row in random_baseline
    )


def test_reassigns_documents_to_empty_kmeans_clusters(spark, tmp_path, monkeypatch):
    original_kmeans = topics.KMeans
    monkeypatch.setattr(
        topics, "KMeans", lambda **options: original_kmeans(**{**options, "k": 2})
    )
    result_df = topics.cluster_topics(build_index(spark, NOTES, tmp_path), topics=4)
    assert_rows(
        result_df.select("topic", "similarity"), [(topic, 1.0) for topic in range(4)]
    )
