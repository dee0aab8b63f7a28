"""Product recommendations based on popularity among customers with similar preferences.

Label propagation over the purchase graph assigns customers to segments. Each segment ranks all its
products, and a customer gets the top-ranked ones they have not bought. If a segment may have too
few, the global ranking also supplies candidates. Cost scales with the number of purchases: there is
no self-join of a customer's products, and no customer-product cross join, which matrix
factorisation would need to rank its recommendations.

Any number of customers may share an order id, and each counts as buying all its products. To avoid
join fan-out, these orders are never expanded to customer-product pairs. Customers who share the
same orders form a group (``party``), whose purchases are excluded from its rankings once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import filter_not_null, explode_range, lookup
from retailmart.operators.ranking import (
    SCORE_DECIMALS,
    top_k_per_group,
    with_global_row_number,
)
from retailmart.workspace import materialize

_PROPAGATION_ITERATIONS = 2
_AUDIENCE_KEYS = ["party", "segment"]

# Weighted purchase count at which a segment's product shares are shrunk by half.
_SHRINKAGE_STRENGTH = 5.0


def recommend_products(
    orders: DataFrame, order_items: DataFrame, cutoff_date: date, top_k: int = 10
) -> DataFrame:
    """Return the top unpurchased products for each customer who bought before ``cutoff_date``."""
    individual_purchases, customer_groups, group_purchases = _purchases(
        orders, order_items, cutoff_date
    )
    edges = _with_degrees(individual_purchases)
    segments = _assign_preference_segments(edges)
    customers = materialize(
        segments.select("customer_id", "segment", "products")
        .join(customer_groups, "customer_id", "full")
        .withColumn("depth", F.coalesce("products", F.lit(0)) + top_k)
    )
    rankings = _get_group_candidates(
        _rank_products_by_segment(edges, segments, group_purchases),
        customers,
        group_purchases,
    )
    bounds = _get_ranking_bounds(rankings, _AUDIENCE_KEYS)

    # Read enough of each ranking to leave top_k products after excluding the customer's purchases.
    top, bottom = F.col("top"), F.col("bottom")
    required_end = top + F.col("depth") - 1
    segment_ranges = lookup(customers, bounds, _AUDIENCE_KEYS, "left", match_nulls=True)
    fallback_customers = _with_global_segment(
        segment_ranges.filter(top.isNull() | (bottom < required_end))
    ).drop("top", "bottom")
    candidate_ranges = segment_ranges.unionByName(
        lookup(fallback_customers, bounds, _AUDIENCE_KEYS, match_nulls=True)
    )
    positions = explode_range(
        candidate_ranges, "position", top, F.least(bottom, required_end)
    )
    candidates = (
        lookup(positions.select("customer_id", "position"), rankings, "position")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(edges, ["customer_id", "product_id"], "left_anti")
    )
    top_products = top_k_per_group(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], top_k
    )
    return top_products.select("customer_id", "rank", "product_id")


def _purchases(
    orders: DataFrame, order_items: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return purchases from unshared orders, customer groups (``party``) and group purchases."""
    prior_orders = filter_not_null(orders, "customer_id").filter(
        F.col("order_date") < cutoff_date
    )
    order_products = (
        filter_not_null(order_items, "product_id")
        .select("order_id", "product_id")
        .distinct()
    )
    order_customers = prior_orders.select("order_id", "customer_id").distinct()
    buyers = materialize(
        lookup(
            order_customers, order_products.select("order_id").distinct(), "order_id"
        )
    )
    order_ownership = buyers.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), (F.count("*") > 1).alias("is_shared")
    )
    individual_purchases = (
        lookup(order_products, order_ownership.filter(~F.col("is_shared")), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("orders"))
    )
    shared_order_buyers = lookup(
        buyers, order_ownership.filter("is_shared").select("order_id"), "order_id"
    )
    group_id = F.bit_xor(F.xxhash64("order_id")).alias("party")
    customer_groups = materialize(
        shared_order_buyers.groupBy("customer_id").agg(group_id)
    )
    group_orders = (
        lookup(shared_order_buyers, customer_groups, "customer_id")
        .groupBy("party", "order_id")
        .count()
    )
    group_purchases = (
        lookup(order_products, group_orders, "order_id")
        .groupBy("party", "product_id")
        .agg(F.max("count").alias("buyers"))
    )
    return individual_purchases, customer_groups, materialize(group_purchases)


def _get_group_candidates(
    product_scores: DataFrame, customers: DataFrame, group_purchases: DataFrame
) -> DataFrame:
    """Truncate each ranking to the depth each group needs and exclude the group's purchases."""
    rankings = with_global_row_number(
        product_scores, "segment", F.desc("score"), "product_id"
    )
    audiences = customers.unionByName(_with_global_segment(customers)).groupBy(
        _AUDIENCE_KEYS
    )
    required_depths = audiences.agg(F.max("depth").alias("depth"))
    required_depths = lookup(
        required_depths, group_purchases.groupBy("party").count(), "party", "left"
    )
    required_depths = lookup(
        required_depths,
        _get_ranking_bounds(rankings, ["segment"]),
        "segment",
        match_nulls=True,
    )
    required_end = F.col("top") + F.col("depth") + F.coalesce("count", F.lit(0)) - 1
    positions = explode_range(
        required_depths, "position", F.col("top"), F.least("bottom", required_end)
    )
    candidates = lookup(positions.select("party", "position"), rankings, "position")
    unpurchased = lookup(
        candidates, group_purchases.drop("buyers"), ["party", "product_id"], "left_anti"
    )
    unpurchased = materialize(unpurchased.withColumnRenamed("position", "place"))
    return with_global_row_number(unpurchased, "party", "place")


def _get_ranking_bounds(rankings: DataFrame, keys: list[str]) -> DataFrame:
    bounds = F.min("position").alias("top"), F.max("position").alias("bottom")
    return rankings.groupBy(keys).agg(*bounds)


def _with_global_segment(customers: DataFrame) -> DataFrame:
    return customers.withColumn("segment", F.lit(None))


def _with_degrees(purchases: DataFrame) -> DataFrame:
    """Add node degrees: ``products`` per customer and ``buyers`` per product."""
    purchases = materialize(purchases)
    customer_degrees = purchases.groupBy("customer_id").agg(
        F.count("*").alias("products")
    )
    product_degrees = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    return materialize(
        lookup(
            lookup(purchases, customer_degrees, "customer_id"),
            product_degrees,
            "product_id",
        )
    )


def _assign_preference_segments(edges: DataFrame) -> DataFrame:
    """Assign each customer a ``segment`` by label propagation.

    The initial label is the customer's most-ordered product, with ties broken by fewest buyers.
    Each iteration propagates labels by weighted vote from customers to products and back.
    """
    order_count = F.col("orders")
    customer_cols = ["customer_id", "products"]
    initial_label = F.max(F.struct(order_count, -F.col("buyers"), "product_id"))[
        "product_id"
    ]
    segments = materialize(
        edges.groupBy(customer_cols).agg(initial_label.alias("segment"))
    )
    for _ in range(_PROPAGATION_ITERATIONS):
        product_segments = _select_segment_by_vote(
            _with_segment(edges, segments),
            ["product_id"],
            order_count * _customer_weight(),
        )
        # Weight by winning vote share so products bought across all segments count for less.
        labeled_edges = lookup(edges, product_segments, "product_id")
        segments = _select_segment_by_vote(
            labeled_edges, customer_cols, order_count * F.col("majority")
        )
    return segments


def _select_segment_by_vote(
    labeled_edges: DataFrame, keys: list[str], weight: Column
) -> DataFrame:
    """Return each key's top ``segment`` by weighted vote, and its vote share as ``majority``."""
    top_segment = F.max(F.struct(F.round("votes", SCORE_DECIMALS), "segment"))[
        "segment"
    ]
    return materialize(
        labeled_edges.groupBy(*keys, "segment")
        .agg(F.sum(weight).alias("votes"))
        .groupBy(keys)
        .agg(
            top_segment.alias("segment"),
            (F.max("votes") / F.sum("votes")).alias("majority"),
        )
    )


def _rank_products_by_segment(
    edges: DataFrame, segments: DataFrame, group_purchases: DataFrame
) -> DataFrame:
    """Score the products in each ``segment``. The null segment holds the global scores.

    A ``score`` is the product's buyer count plus its expected buyer count if all customers bought
    like the segment.
    """
    segment_purchases = materialize(
        _with_segment(edges, segments)
        .groupBy("segment", "product_id", "buyers")
        .agg(F.sum(_customer_weight()).alias("evidence"))
    )
    segment_totals = segment_purchases.groupBy("segment").agg(
        F.sum("evidence").alias("total")
    )
    smoothed_share = F.col("evidence") / (F.col("total") + _SHRINKAGE_STRENGTH)
    segment_scores = lookup(segment_purchases, segment_totals, "segment").select(
        "segment",
        "product_id",
        (F.ceil(smoothed_share * edges.count()) + F.col("buyers")).alias("score"),
    )
    buyer_counts = (
        segment_purchases.select("product_id", "buyers")
        .distinct()
        .unionByName(group_purchases.drop("party"))
    )
    global_scores = buyer_counts.groupBy("product_id").agg(
        F.sum("buyers").alias("score")
    )
    return segment_scores.unionByName(global_scores, allowMissingColumns=True)


def _with_segment(edges: DataFrame, segments: DataFrame) -> DataFrame:
    return lookup(edges, segments.select("customer_id", "segment"), "customer_id")


def _customer_weight() -> Column:
    """Down-weight customers who buy many products, as they are a weak signal of affinity."""
    return 1 / F.sqrt("products")
