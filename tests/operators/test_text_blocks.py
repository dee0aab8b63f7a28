"""Test block matrix multiplication against a dense NumPy reference."""

import numpy as np
import pytest

from retailmart.operators import text_blocks
from retailmart.operators.text_blocks import TextBlocks
from tests.support import create_df

WEIGHTS_SCHEMA = "doc long, term string, weight double"


def test_gram_matrix_product_matches_dense_reference(spark, monkeypatch):
    monkeypatch.setattr(text_blocks, "_POSTINGS_PER_BLOCK", 20)
    rng = np.random.default_rng(0)
    matrix = rng.random((40, 25)) * (rng.random((40, 25)) < 0.2)
    vectors = rng.normal(size=(20, 3))
    postings = [(d, f"t{t}", matrix[d, t]) for d, t in np.argwhere(matrix).tolist()]
    rows = [(f"t{term}", vector) for term, vector in enumerate(vectors.tolist())]
    term_vectors = create_df(spark, "term string, vector array<double>", rows)

    blocks = TextBlocks.of(create_df(spark, WEIGHTS_SCHEMA, postings), "doc")
    actual = dict(blocks.there_and_back(term_vectors, 3).collect())
    expected = matrix[:, :20].T @ matrix[:, :20] @ vectors
    assert actual == {
        f"t{term}": pytest.approx(row) for term, row in enumerate(expected.tolist())
    }


def test_documents_with_same_top_term_are_spread_across_blocks(spark):
    blocks = TextBlocks.of(
        create_df(spark, WEIGHTS_SCHEMA, [(n, "hot", 1.0) for n in range(400)]), "doc"
    )
    assert (
        max(size for _, size in blocks.texts.groupBy("block").count().collect()) < 200
    )
