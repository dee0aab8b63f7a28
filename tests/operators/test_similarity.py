"""Test top-k similarity search against brute-force scoring of all query-document pairs."""

from functools import cache
from itertools import groupby
from math import hypot
from random import Random

import pyarrow as pa
import pytest

from retailmart.operators import shard_scoring, similarity
from tests.support import assert_equal_rows, assert_rows, create_df


def vector(rng, num_terms):
    """Return a random unit vector with skewed terms and few distinct weights, to produce ties."""
    counts = {
        f"t{int(60 ** rng.random())}": rng.choice([1, 1, 2, 5])
        for _ in range(num_terms)
    }
    return {term: count / hypot(*counts.values()) for term, count in counts.items()}


_random = Random(0)
DOCUMENTS = {
    f"d{n}": vector(_random, _random.choice([1, 2, 5, 30])) for n in range(600)
}
DOCUMENTS |= {f"{prefix}{n}": DOCUMENTS["d7"] for prefix in "Zé" for n in range(150)}
QUERIES = {f"q{n}": vector(_random, _random.choice([1, 2, 3, 20])) for n in range(120)}
QUERIES |= {
    f"against{n}": {**QUERIES[f"q{n}"], f"t{n % 3 + 1}": -0.5} for n in range(30)
}
QUERIES |= {
    "copy": DOCUMENTS["d7"],
    "unknown": {"nowhere": 1.0},
    "only against": {"t1": -1.0},
}


@cache
def all_scores(query):
    return {
        doc: sum(
            weight * doc_vector.get(term, 0) for term, weight in QUERIES[query].items()
        )
        for doc, doc_vector in DOCUMENTS.items()
    }


def brute_force(k, min_score):
    for query in QUERIES:
        scores = all_scores(query)
        candidates = [
            doc for doc, score in scores.items() if score > 0 and score >= min_score
        ]
        top_docs = sorted(candidates, key=lambda doc: (-round(scores[doc], 9), doc))[:k]
        yield from (
            (query, doc, scores[doc], rank) for rank, doc in enumerate(top_docs, 1)
        )


def weights(spark, id_col, vectors):
    rows = [
        (name, *entry) for name, entries in vectors.items() for entry in entries.items()
    ]
    return create_df(spark, f"{id_col} string, term string, weight double", rows)


@pytest.mark.parametrize("shards", [1, 2, 20])
@pytest.mark.parametrize(("k", "min_score"), [(1, 0), (10, 0), (4, 0.71)])
def test_top_matches_equal_brute_force(spark, shards, k, min_score):
    queries = weights(spark, "query", QUERIES)
    postings = weights(spark, "doc", DOCUMENTS)
    matches = similarity.find_top_matches(queries, postings, k, min_score, shards)
    assert_rows(matches, brute_force(k, min_score))


@pytest.mark.parametrize(
    "candidate_cost", [0, 10**9], ids=["by bounds", "by adding up"]
)
@pytest.mark.parametrize("block_size", [1, 48])
@pytest.mark.parametrize(("k", "bar"), [(1, 0.0), (10, 0.0), (4, 0.71)])
def test_both_shard_scoring_strategies_are_exact(
    monkeypatch, candidate_cost, block_size, k, bar
):
    def to_arrow(id_col, vectors):
        entries = [
            [{"term": term, "weight": weight} for term, weight in term_weights.items()]
            for term_weights in vectors.values()
        ]
        return pa.table(
            {id_col: list(vectors), "entries": entries, "bar": [bar] * len(vectors)}
        )

    monkeypatch.setattr(shard_scoring, "_CANDIDATE_COST", candidate_cost)
    monkeypatch.setattr(shard_scoring, "_POSTINGS_PER_BLOCK", block_size)
    scored = shard_scoring.score_shard(
        to_arrow("query", QUERIES), to_arrow("doc", DOCUMENTS), k, 2e-9
    )
    candidates = [tuple(row.values()) for row in scored.to_pylist() if row["score"] > 0]
    candidates.sort(key=lambda row: (row[0], -round(row[2], 9), row[1]))
    top_k = [
        row
        for _, group in groupby(candidates, lambda row: row[0])
        for row in list(group)[:k]
    ]
    assert_equal_rows(top_k, [row[:3] for row in brute_force(k, bar)])
    assert len(candidates) < 1.2 * len(top_k)


def test_tiled_hot_shards_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ENTRIES_PER_TASK", 200)
    queries = weights(spark, "query", QUERIES)
    postings = weights(spark, "doc", DOCUMENTS)
    assert_rows(
        similarity.find_top_matches(queries, postings, 3, shards=9), brute_force(3, 0)
    )


@pytest.mark.parametrize("shards", [1, 2, 20])
def test_empty_corpus_returns_no_matches(spark, shards):
    queries = weights(spark, "query", QUERIES)
    postings = weights(spark, "doc", {})
    assert_rows(similarity.find_top_matches(queries, postings, 3, shards=shards), [])
