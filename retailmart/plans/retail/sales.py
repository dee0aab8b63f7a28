"""Reports for the sales dashboard."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.money import MONEY_TYPE, line_amount, sum_amount_or_zero
from retailmart.operators.joins import filter_not_null, lookup
from retailmart.operators.ranking import top_k_per_group

# Maps each cube dimension to the bit set in ``rollup_level`` when it is rolled up.
CUBE_DIMENSIONS = {"month": 4, "state": 2, "category": 1}
_CUBE_LEVELS = range(2 ** len(CUBE_DIMENSIONS))

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute daily orders, buyers and revenue, with 7-day rolling and cumulative revenue."""
    dated_facts = filter_not_null(facts, "order_date")
    cancelled_order_id = F.when(F.col("status") == "CANCELLED", F.col("order_id"))
    daily_totals = dated_facts.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(cancelled_order_id).alias("cancelled_orders"),
        F.count_distinct("customer_id").alias("customers"),
        sum_amount_or_zero("order_amount").alias("revenue"),
    )
    # An unpartitioned window is safe here: there is only one row per day.
    date_window = Window.orderBy(F.unix_date("order_date"))
    return daily_totals.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(date_window.rangeBetween(-6, 0))
            .cast(MONEY_TYPE),
            "revenue_to_date": F.sum("revenue").over(date_window).cast(MONEY_TYPE),
        }
    )


def build_dashboard_cube(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, units and revenue by month, state and category, with all subtotals.

    Dimensions are deduplicated to the minimum value per id to prevent join fan-out. Orders and line
    items are both pre-aggregated before the join. One row per order is flagged in each cell, making
    distinct order counts additive. Subtotals can then be rolled up from the finest grain, whereas
    ``cube`` would expand every line item into eight rows.
    """
    states = customers.groupBy("customer_id").agg(F.min("state").alias("state"))
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    order_counts = (
        lookup(orders, states, "customer_id", "left")
        .groupBy("order_id", F.trunc("order_date", "month").alias("month"), "state")
        .agg(F.count("*").alias("copies"))
    )
    item_totals = (
        lookup(order_items, categories, "product_id", "left")
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    base_aggregates = (
        _with_distinct_order_bitmask(order_counts, ["month", "state"], "placed_counts")
        .join(
            _with_distinct_order_bitmask(item_totals, ["category"], "sold_counts"),
            "order_id",
        )
        .withColumn("counts", F.col("placed_counts").bitwiseAND(F.col("sold_counts")))
        .groupBy(*CUBE_DIMENSIONS, "counts")
        .agg(
            F.count("*").alias("orders"),
            *(
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in ("units", "revenue")
            ),
        )
    )
    level = F.col("rollup_level")
    grouping_cols = [
        F.when(level.bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_DIMENSIONS.items()
    ]
    return (
        base_aggregates.withColumn("rollup_level", F.explode(F.lit(list(_CUBE_LEVELS))))
        .groupBy(level, *grouping_cols)
        .agg(
            F.sum(F.col("orders") * F.bit_get("counts", level)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            sum_amount_or_zero("revenue").alias("revenue"),
        )
    )


def _with_distinct_order_bitmask(
    df: DataFrame, dimensions: list[str], output_col: str
) -> DataFrame:
    """Add a bitmask of the rollup levels at which the row is the first for its order and cell."""
    grouping_set_masks = Counter()
    for level in _CUBE_LEVELS:
        grouping_set_masks[
            tuple(d for d in dimensions if not level & CUBE_DIMENSIONS[d])
        ] += (1 << level)
    bitmask = F.lit(grouping_set_masks.pop(tuple(dimensions)))
    for grouping_set, level_mask in grouping_set_masks.items():
        row_number = F.row_number().over(
            Window.partitionBy("order_id", *grouping_set).orderBy(*dimensions)
        )
        bitmask += F.when(row_number == 1, level_mask).otherwise(0)
    return df.repartition("order_id").withColumn(output_col, bitmask)


def get_top_products(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` products by revenue per category, excluding line items with no order."""
    product_sales = (
        lookup(
            order_items, orders.select("order_id").distinct(), "order_id", "left_semi"
        )
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            sum_amount_or_zero(line_amount()).alias("revenue"),
        )
    )
    product_details = products.groupBy("product_id").agg(
        F.min("category").alias("category"), F.min("product_name").alias("product_name")
    )
    enriched_sales = product_sales.join(product_details, "product_id", "left")
    top_products = top_k_per_group(
        enriched_sales, ["category"], [F.desc("revenue"), "product_id"], top_k
    )
    return top_products.select(
        "category", "rank", "product_id", "product_name", "units", "revenue"
    )


def build_order_list(
    facts: DataFrame, order_items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich order facts with customer ``email``, line count (``lines``) and ``top_category``.

    The top category has the most revenue in the order; ties go to the one that sorts first. Both
    dimensions are deduplicated by id and left-joined, so no fact rows are dropped or duplicated.
    """
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("revenue"), "category")
    )
    order_summaries = (
        lookup(order_items, categories, "product_id", "left")
        .groupBy("order_id", "category")
        .agg(
            F.count("*").alias("lines"),
            sum_amount_or_zero(line_amount()).alias("revenue"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    customer_emails = customers.groupBy("customer_id").agg(
        F.lit(True).alias("customer_known"), F.min("email").alias("email")
    )
    facts_with_email = lookup(facts, customer_emails, "customer_id", "left").fillna(
        {"customer_known": False}
    )
    return lookup(facts_with_email, order_summaries, "order_id", "left").fillna(
        {"lines": 0}
    )


def compute_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of order value by month and status."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amounts = F.percentile_approx(
        "order_amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(facts, "order_amount")
        .groupBy(F.trunc("order_date", "month").alias("month"), "status")
        .agg(
            F.count("*").alias("facts"),
            *(amounts[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
