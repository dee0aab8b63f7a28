"""Topics for browsing: spherical k-means over the index weights."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.operators.joins import lookup
from retailmart.plans.search.index import SearchIndex
from retailmart.sources.documents import doc_id
from retailmart.workspace import materialize

# Terms are hashed into this many dimensions, which fixes the size of the centres that k-means
# sends to every task however large the vocabulary grows.
DIMENSIONS = 2**14

_ITERATIONS = 12

# Cosines ignore scale, so weights become whole numbers, whose sums do not depend on their order.
_WEIGHT_SCALE = 1_000_000


def cluster_topics(index: SearchIndex, topics: int = 12, seed: int = 0) -> DataFrame:
    """Give each document with terms a ``topic`` from 0, and its ``similarity`` to that topic.

    The similarity is the cosine to the mean of the topic's documents over the true vocabulary.
    """
    weights = index.weights()
    vectors = materialize(_build_hashed_vectors(weights))
    if vectors.isEmpty():
        assigned = vectors.withColumn("topic", F.lit(0))
    else:
        k_means = KMeans(
            k=topics,
            distanceMeasure="cosine",
            maxIter=_ITERATIONS,
            seed=seed,
            predictionCol="topic",
        )
        assigned = k_means.fit(vectors).transform(vectors)
    labelled = materialize(assigned.select("doc", "contents", "topic"))
    members = weights.join(_fill_empty_topics(labelled, topics).drop("contents"), "doc")

    centres = materialize(
        members.groupBy("topic", "term").agg(F.sum("weight").alias("pull"))
    )
    lengths = centres.groupBy("topic").agg(
        F.sqrt(F.sum(F.col("pull") ** 2)).alias("length")
    )
    products = (
        lookup(members, centres, ["topic", "term"])
        .groupBy("doc", "topic")
        .agg(F.sum(F.col("weight") * F.col("pull")).alias("product"))
    )
    return products.join(F.broadcast(lengths), "topic").select(
        doc_id("doc").alias("doc_id"),
        "topic",
        (F.col("product") / F.col("length")).alias("similarity"),
    )


def _fill_empty_topics(labelled: DataFrame, topics: int) -> DataFrame:
    """Give each topic that k-means left empty one set of equal documents that another can spare."""
    anchors = dict(labelled.groupBy("topic").agg(F.min("contents")).collect())
    empty = [topic for topic in range(topics) if topic not in anchors]
    if not empty:
        return labelled
    spare = labelled.filter(~F.col("contents").isin(list(anchors.values()))).select(
        "contents"
    )
    topic = F.col("topic")
    for row, free in zip(spare.distinct().orderBy("contents").take(len(empty)), empty):
        topic = F.when(F.col("contents") == row.contents, free).otherwise(topic)
    return labelled.withColumn("topic", topic)


def _build_hashed_vectors(weights: DataFrame) -> DataFrame:
    """Each ``doc`` with its ``features`` and a hash of them as ``contents``."""
    features = _sparse_vector(F.col("cells.index"), F.col("cells.value"))
    return (
        weights.repartition("doc")
        .groupBy("doc", F.pmod(F.hash("term"), F.lit(DIMENSIONS)).alias("index"))
        .agg(F.sum(F.ceil(F.col("weight") * _WEIGHT_SCALE)).alias("value"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("index", "value"))).alias("cells"))
        .select(
            "doc", features.alias("features"), F.xxhash64("cells").alias("contents")
        )
    )


def _sparse_vector(indices: Column, values: Column) -> Column:
    """SQL has no constructor for sparse vectors, but it can read their stored form as JSON."""
    stored = F.struct(
        F.lit(0).alias("type"),
        F.lit(DIMENSIONS).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    text = F.to_json(F.struct(stored.alias("vector")))
    return F.from_json(text, StructType().add("vector", VectorUDT()))["vector"]
