"""Warehouse models, from raw tables through staging to the marts.

Duplicate source rows and keys are preserved intentionally: ``quality`` reports them, and
``build_deduplicated_order_facts`` builds a fact table without them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.money import to_cents, line_amount, sum_amount
from retailmart.functions.times import parse_date_prefix
from retailmart.operators.joins import filter_not_null, lookup
from retailmart.operators.ranking import max_row_per_key
from retailmart.operators.sequences import HOT_KEY_ROWS, detect_hot_keys

CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "city",
    "state",
    "signup_date",
)
PRODUCT_COLUMNS = ("product_id", "product_name", "category")
ORDER_KEYS = ("order_id", "customer_id", "order_date", "status")
FACT_COLUMNS = (*ORDER_KEYS, "order_amount")


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Uppercase names, lowercase emails and parse the signup date."""
    return raw_customers.select(*CUSTOMER_COLUMNS).withColumns(
        {
            "first_name": F.upper("first_name"),
            "last_name": F.upper("last_name"),
            "email": F.lower("email"),
            "signup_date": parse_date_prefix("signup_date"),
        }
    )


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Select the order columns and parse ``order_date``. Unparseable dates become null."""
    return with_order_date(raw_orders).select(*ORDER_KEYS, "updated_at")


def stage_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Select the line item columns used by the warehouse."""
    return raw_order_items.select("order_id", "product_id", "quantity", "price")


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Select the product columns used by the warehouse."""
    return raw_products.select(*PRODUCT_COLUMNS)


def with_order_date(orders: DataFrame) -> DataFrame:
    """Replace the ``order_date`` column with its parsed date."""
    return orders.withColumn("order_date", parse_date_prefix("order_date"))


def filter_customers_with_email(raw_customers: DataFrame) -> DataFrame:
    """Return the raw customer rows with a non-null email, including empty strings."""
    return filter_not_null(raw_customers, "email")


def build_customer_dimension(staged_customers: DataFrame) -> DataFrame:
    """Build the customer dimension from staged customers."""
    return staged_customers.select(*CUSTOMER_COLUMNS)


def build_product_dimension(staged_products: DataFrame) -> DataFrame:
    """Build the product dimension from staged products."""
    return staged_products.select(*PRODUCT_COLUMNS)


def compute_order_totals(order_items: DataFrame) -> DataFrame:
    """Sum line items into an ``order_amount`` per order, which is null if all amounts are null."""
    valid_items = filter_not_null(order_items, "order_id")
    return valid_items.groupBy("order_id").agg(
        sum_amount(line_amount()).alias("order_amount")
    )


def enrich_orders(
    staged_orders: DataFrame, order_items: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the orders that have line items, with their amounts in dollars and cents.

    This is equivalent to joining orders to line items and summing, so a duplicated order row
    doubles its amount. Line items are pre-aggregated to avoid join fan-out.

    Orders are sampled to detect hot keys, with ``hot_rows`` as the row threshold. Pass 0 to treat
    every key as potentially hot, which adds shuffles but keeps evaluation lazy.
    """
    # Without hot order IDs, one shuffle per table covers the join and both aggregations.
    may_be_skewed = hot_rows == 0 or detect_hot_keys(
        staged_orders, "order_id", hot_rows
    )
    join_fn = lookup if may_be_skewed else DataFrame.join
    return (
        join_fn(staged_orders, compute_order_totals(order_items), "order_id")
        .groupBy(*ORDER_KEYS)
        .agg(sum_amount("order_amount").alias("order_amount"))
        .withColumn("order_amount_cents", to_cents(F.col("order_amount")))
    )


def order_facts(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Build the full order fact table from the raw tables."""
    enriched = enrich_orders(
        stage_orders(raw_orders), stage_order_items(raw_order_items)
    )
    return enriched.select(*FACT_COLUMNS)


def build_deduplicated_order_facts(
    raw_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build one fact row per order from its latest raw row, with a ``source_rows`` count."""
    precedence = ["updated_at", "status", "order_date", "customer_id"]
    latest = max_row_per_key(
        raw_orders, "order_id", precedence, F.count("*").alias("source_rows")
    )
    facts = with_order_date(latest).join(compute_order_totals(order_items), "order_id")
    return facts.select(*FACT_COLUMNS, "source_rows")
