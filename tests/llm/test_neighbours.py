"""Tests for approximate nearest neighbour recall and scores against brute-force search."""

import math

import numpy as np
import pytest

from retailmart.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from retailmart.llm.neighbours import VectorIndex, find_nearest_neighbours
from retailmart.llm.vectors import pack_valid_vectors
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, create_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, matrix):
    return create_df(spark, SCHEMA, enumerate(matrix.tolist()))


def pairwise_cosine_similarity(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ normalized.T - 9 * np.eye(len(matrix))


def test_recall_is_high_on_random_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 48))
    vectors_df = table(spark, matrix)
    exact_scores = pairwise_cosine_similarity(matrix)
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 3 = 0"), k=5)
    )
    assert [row[:2] for row in neighbours] == [
        (q, r) for q in range(0, 3000, 3) for r in range(1, 6)
    ]
    assert all(
        math.isclose(score, exact_scores[q, v], abs_tol=1e-12)
        for q, _, v, score in neighbours
    )
    kth_scores = np.sort(exact_scores, axis=1)[:, -5]
    assert (
        np.mean([exact_scores[q, v] >= kth_scores[q] for q, _, v, _ in neighbours])
        >= 0.95
    )


def test_tiling_a_skewed_bucket_preserves_recall(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=16) + rng.normal(size=(300, 16)) / 20
    vectors_df = pack_valid_vectors(table(spark, matrix))
    exact_scores = pairwise_cosine_similarity(matrix)
    index = VectorIndex.build(vectors_df, k=2, tables=1)
    neighbours_df = index.search(vectors_df, probes=2**index.hashing.bits, tile_size=40)
    nearest_ids = np.argsort(-exact_scores, axis=1)[:, :2].tolist()
    expected = [
        (q, r + 1, v, exact_scores[q, v])
        for q in range(300)
        for r, v in enumerate(nearest_ids[q])
    ]
    assert_rows(neighbours_df, expected)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *((vec_id, [3.0, 4.0]) for vec_id in range(10, 40)),
        *[
            (10, [3.0, 4.0]),
            (None, [3.0, 4.0]),
            (50, [-1e300]),
            (51, [-1e-300, 0.0, 0.0]),
        ],
    ]
    vectors_df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 11 OR vec_id IN (39, 50)"), k=2
    )
    expected = [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (39, 1, 10, 1),
        (39, 2, 11, 1),
        (50, 1, 51, 1),
    ]
    assert_rows(neighbours_df, [*expected, (50, 2, 10, -0.6)])


@pytest.mark.parametrize("kind", ["float", "int"])
def test_queries_keep_precision_when_indexed_vectors_have_narrower_type(spark, kind):
    vectors_df = create_df(
        spark, SCHEMA, [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [None])]
    )
    vectors_df = vectors_df.selectExpr(
        "vec_id", f"CAST(embedding AS array<{kind}>) AS embedding"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, create_df(spark, SCHEMA, [(0, [1.0, 1.0 + 1e-10])]), k=3
    )
    assert_rows(neighbours_df.select("rank", "vec_id"), [(1, 2), (2, 1)])


@pytest.mark.parametrize("count", [0, 2])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors_df = create_df(spark, SCHEMA, [(0, [1.0, 1.0]), (1, [-1.0, -1.0])][:count])
    expected = [(0, 1, 1, -1.0), (1, 1, 0, -1.0)][:count]
    assert_rows(find_nearest_neighbours(vectors_df, vectors_df, k=5), expected)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(np.kron(h2, h2), h2))


def test_multiprobe_lsh_has_high_recall_and_few_false_positives():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 60))
    hasher = CrossPolytopeHash(dimensions=60, bits=13, tables=10)
    primary_buckets = hasher.buckets(vectors)
    probed_buckets = hasher.buckets(
        vectors + rng.normal(size=vectors.shape) / 2, probes=8
    )
    assert np.array_equal(hasher.buckets(vectors, probes=8)[:, :, :1], primary_buckets)
    assert (probed_buckets == primary_buckets).any(axis=(1, 2)).mean() > 0.98
    assert (probed_buckets == np.roll(primary_buckets, 1, axis=0)).any(
        axis=(1, 2)
    ).mean() < 0.04
