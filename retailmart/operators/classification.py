"""Classifiers shared by the prediction jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import filter_not_null, lookup
from retailmart.operators.ranking import score_desc, top_k_per_group
from retailmart.workspace import materialize

# L2 regularization strength in equivalent examples, so its effect shrinks as the data grows.
_REGULARIZATION_EXAMPLES = 10

# Smoothing pseudocount per word, distributed across labels in proportion to their priors.
_WORD_SMOOTHING = 1.0


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``.

    Identical examples are aggregated into weighted rows, so each optimizer pass reads them once.
    If either class is missing, every row gets the smoothed base rate.
    """
    feature_cols = {
        f"feature_{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    training = materialize(
        examples.withColumns(feature_cols)
        .groupBy(*feature_cols, F.col(label_col).cast("double").alias("label"))
        .count()
        .select(
            array_to_vector(F.array(*feature_cols)).alias("features"), "label", "count"
        )
    )
    label_counts = dict(training.groupBy("label").agg(F.sum("count")).collect())
    example_count = sum(label_counts.values())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (example_count + 2))
    estimator = LogisticRegression(
        regParam=_REGULARIZATION_EXAMPLES / example_count, tol=1e-4, weightCol="count"
    )
    model = estimator.fit(training)
    weighted_features = (
        x * float(weight) for x, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))


def predict_leave_one_out(df: DataFrame, key: str) -> DataFrame:
    """Predict each row's ``label`` from its ``words`` using naive Bayes trained on all other rows.

    ``df`` has a unique key, an array of distinct ``words`` and a nullable ``label``. The model
    consists of counts, so a row is held out by subtracting its own contribution. Returns the key
    and ``predicted`` for every row, provided that at least one other row is labelled.
    """
    label_counts = materialize(
        filter_not_null(df, "label")
        .groupBy(F.col("label").alias("predicted"))
        .agg(F.count("*").alias("size"))
    )
    labelled_count = label_counts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Fall back to the most frequent label. Take two, as holding out a row can promote the second.
    top_labels = [
        row.predicted
        for row in label_counts.orderBy(F.desc("size"), "predicted").take(2)
    ]

    words = df.select(key, "label", F.explode("words").alias("word"))
    word_label_counts = materialize(
        filter_not_null(words, "label")
        .groupBy("word", F.col("label").alias("predicted"))
        .count()
    )
    held_out_count = F.col("label").eqNullSafe(F.col("predicted")).cast("int")
    evidence = (
        lookup(words, word_label_counts, "word")
        .withColumn("count", F.col("count") - held_out_count)
        .drop("word")
    )
    fallback = df.select(
        key,
        "label",
        F.explode(F.lit(top_labels).cast("array<string>")).alias("predicted"),
        F.lit(0).alias("count"),
    )

    training_count = labelled_count - F.col("label").isNotNull().cast("int")
    word_score = F.log1p(F.col("count") / (_WORD_SMOOTHING * F.col("prior")))
    scores = (
        lookup(evidence.unionByName(fallback), label_counts, "predicted")
        .withColumn(
            "prior", F.try_divide(F.col("size") - held_out_count, training_count)
        )
        .filter(F.col("prior") > 0)
        .groupBy(key, "predicted")
        .agg((F.log(F.max("prior")) + F.sum(word_score)).alias("score"))
    )
    predictions = top_k_per_group(scores, [key], [score_desc("score"), "predicted"], 1)
    return predictions.select(key, "predicted")
