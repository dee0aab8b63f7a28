"""Data quality checks for the marts, and pre-build checks for the raw tables."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.money import MONEY_TYPE, line_amount, sum_amount_or_zero
from retailmart.operators import checks
from retailmart.workspace import materialize

# Freshness thresholds: maximum time since the raw orders were last updated.
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


@dataclass(frozen=True)
class QualityReport:
    """Data quality results, with one row per check in ``outcomes``."""

    outcomes: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.outcomes.filter(F.col("status") != "pass").isEmpty()


def get_failing_rows(customers: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """Map each check on the customer dimension and order fact table to its failing rows."""
    return {
        "dim_customers_id_not_null": checks.find_null_keys(customers, "customer_id"),
        "dim_customers_id_unique": checks.find_duplicate_keys(customers, "customer_id"),
        "fct_orders_id_not_null": checks.find_null_keys(facts, "order_id"),
        "fct_orders_id_unique": checks.find_duplicate_keys(facts, "order_id"),
        "fct_orders_customer_exists": checks.find_orphan_rows(
            facts, customers, "customer_id"
        ),
        "fct_orders_amount_not_negative": checks.find_negative_values(
            facts, "order_amount"
        ),
    }


def check_marts(customers: DataFrame, facts: DataFrame) -> QualityReport:
    """Run all data quality checks without stopping at the first failure."""
    return QualityReport(
        materialize(checks.build_check_report(get_failing_rows(customers, facts)))
    )


def find_duplicate_mart_keys(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the duplicate keys in both marts, labeled by ``model``."""
    duplicate_customers = checks.find_duplicate_keys(customers, "customer_id")
    duplicate_orders = checks.find_duplicate_keys(facts, "order_id")
    return duplicate_customers.select(
        F.lit("dim_customers").alias("model"), "*"
    ).unionByName(duplicate_orders.withColumn("model", F.lit("fct_orders")))


def check_order_freshness(
    raw_orders: DataFrame,
    *check_times: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the freshness status of the raw orders at each check time."""
    return checks.check_freshness(
        raw_orders, "updated_at", check_times, warn_after, error_after
    )


def compute_status_coverage(raw_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each status in the lookup or the orders, with its description and order row count."""
    status_counts = raw_orders.groupBy("status").agg(F.count("*").alias("order_rows"))
    return statuses.join(status_counts, "status", "full").fillna({"order_rows": 0})


def audit_join_losses(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Report rows and amounts lost joining orders, line items and products, by problem and key.

    Each side is reduced to one row per join key before the comparison, including null keys.
    """

    def aggregate_lines_by(key: str) -> DataFrame:
        return order_items.groupBy(F.col(key).alias("key_value")).agg(
            F.count("*").alias("row_count"),
            sum_amount_or_zero(line_amount()).alias("amount"),
        )

    order_counts = orders.groupBy(F.col("order_id").alias("key_value")).count()
    problem = F.when(F.col("count").isNull(), "lines_without_order").when(
        F.col("row_count").isNull(), "order_without_lines"
    )
    unmatched_orders = (
        aggregate_lines_by("order_id")
        .join(order_counts, "key_value", "full")
        .filter(problem.isNotNull())
        .select(
            problem.alias("problem"),
            "key_value",
            F.coalesce("row_count", "count").alias("row_count"),
            F.coalesce("amount", F.lit(0)).cast(MONEY_TYPE).alias("amount"),
        )
    )
    product_ids = products.select(F.col("product_id").alias("key_value")).distinct()
    unknown_products = aggregate_lines_by("product_id").join(
        product_ids, "key_value", "left_anti"
    )
    return unmatched_orders.unionByName(
        unknown_products.withColumn("problem", F.lit("unknown_product"))
    )
