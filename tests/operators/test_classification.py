"""Tests for the shared classifiers."""

import pytest
from pyspark.sql import functions as F

from retailmart.operators.classification import (
    fit_logistic_regression,
    predict_leave_one_out,
)
from tests.support import assert_rows, create_df

LABELLED_SCHEMA = "key int, words array<string>, label string"


def test_predicted_probabilities_match_observed_rates(spark):
    outcomes = [(0, n < 100) for n in range(1000)] + [(1, n < 700) for n in range(1000)]
    train_df = create_df(spark, "x int, bought boolean", outcomes)
    probability = fit_logistic_regression(train_df, [F.col("x")], "bought")
    predictions = dict(train_df.select("x", probability).distinct().collect())
    assert predictions == pytest.approx({0: 0.1, 1: 0.7}, abs=0.02)


@pytest.mark.parametrize(
    ("outcomes", "rate"), [([], 0.5), ([True] * 3, 0.8), ([False] * 3, 0.2)]
)
def test_falls_back_to_smoothed_rate_when_a_class_is_missing(spark, outcomes, rate):
    train_df = create_df(spark, "bought boolean", zip(outcomes))
    assert_rows(
        spark.range(1).select(fit_logistic_regression(train_df, [F.lit(1)], "bought")),
        [(rate,)],
    )


def test_leave_one_out_prediction_ignores_own_label(spark):
    other_rows = [
        (1, ["tent"], "out"),
        (2, ["tent", "red"], "out"),
        (3, ["pan", "red"], "home"),
    ]
    for label in ("home", "own", None):
        df = create_df(
            spark, LABELLED_SCHEMA, [*other_rows, (0, ["tent", "unique"], label)]
        )
        assert_rows(predict_leave_one_out(df, "key").filter("key = 0"), [(0, "out")])


def test_single_labelled_row_yields_predictions_only_for_other_rows(spark):
    df = create_df(
        spark, LABELLED_SCHEMA, [(0, ["pan"], "home"), (1, None, None), (2, [], None)]
    )
    assert_rows(predict_leave_one_out(df, "key"), [(1, "home"), (2, "home")])
