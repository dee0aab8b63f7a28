"""Product analytics: market basket analysis, co-purchase PageRank and category prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.text import extract_terms
from retailmart.operators.baskets import Baskets
from retailmart.operators.classification import predict_leave_one_out
from retailmart.operators.joins import filter_not_null, lookup, repartition_small_scan
from retailmart.operators.ranking import top_k_per_group
from retailmart.workspace import materialize


def build_order_baskets(order_items: DataFrame) -> Baskets:
    """Build a basket of distinct products for each order, ignoring quantity and price."""
    return Baskets.of(order_items, "order_id", "product_id")


def find_frequent_pairs(
    baskets: Baskets, top_k: int = 5, min_baskets: int = 3
) -> DataFrame:
    """Return each product's ``top_k`` most co-purchased products, with confidence and lift."""
    pairs = baskets.frequent_pairs(min_baskets).toDF(
        "product_id", "other_id", "together"
    )
    top_pairs = top_k_per_group(
        pairs, ["product_id"], [F.desc("together"), "other_id"], top_k
    )
    item_counts = baskets.members().groupBy("item").count()
    pairs_with_counts = top_pairs.join(
        item_counts.toDF("product_id", "own_baskets"), "product_id"
    )
    confidence = F.col("together") / F.col("own_baskets")
    return lookup(
        pairs_with_counts, item_counts.toDF("other_id", "other_baskets"), "other_id"
    ).select(
        "product_id",
        "rank",
        "other_id",
        "together",
        confidence.alias("confidence"),
        (confidence * baskets.count() / F.col("other_baskets")).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 5, max_size: int = 5
) -> DataFrame:
    """Return frequent itemsets of two or more products, as comma-separated ids."""
    return baskets.frequent_sets(min_baskets, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"),
        F.size("items").alias("size"),
        "baskets",
    )


def compute_product_pagerank(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. Scores sum to 1."""
    return baskets.centrality(iterations, damping).withColumnRenamed(
        "item", "product_id"
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's category and a leave-one-out prediction based on its name.

    Predictions can be used to impute missing categories or flag possibly mislabeled products.
    """
    features = materialize(
        filter_not_null(products, "product_id")
        .groupBy("product_id")
        .agg(
            F.min(F.nullif("category", F.lit(""))).alias("label"),
            F.array_distinct(extract_terms(F.min("product_name"))).alias("words"),
        )
    )
    predictions = predict_leave_one_out(repartition_small_scan(features), "product_id")
    return features.join(predictions, "product_id", "left").select(
        "product_id",
        F.col("label").alias("category"),
        F.col("predicted").alias("predicted_category"),
    )
