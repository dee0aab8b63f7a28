"""Entry points for the retail jobs, which read the raw tables in ``data_dir``."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import distinct_times, from_micros, instant, utc
from retailmart.operators import checks
from retailmart.operators.baskets import Baskets
from retailmart.operators.history import VALIDITY_COLUMNS, get_versions_as_of
from retailmart.plans.retail import (
    build,
    customer_history,
    customers,
    models,
    order_changes,
    products,
    quality,
    recommendations,
    sales,
)
from retailmart.plans.retail.customer_history import CUSTOMER_RULES, CustomerHistory
from retailmart.plans.retail.order_fact import OrderFact, audit_drift, latest_facts
from retailmart.plans.retail.schedule import Warehouse
from retailmart.sources.raw import Catalog, read_raw
from retailmart.workspace import materialize, scratch_path

# As-of timestamps for reports and cutoff dates for predictions.
FRESHNESS_CHECKS = (
    utc("2025-04-28 12:00"),
    utc("2025-04-29 12:00"),
    utc("2025-04-30 12:00"),
)
HISTORY_LOOKUPS = (utc("2025-01-01 02:00"), utc("2025-03-15 00:00"))
PREDICT_REPEATS_FROM = date(2025, 3, 31)
RECOMMEND_FROM = date(2025, 4, 1)


def retail_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and profile all ten models."""
    return build.profile_models(
        build.build_retail(spark, data_dir, scratch_path(spark, "retail"))
    )


def marts_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models from catalog tables and serve the order list from a separate session."""
    build_session = spark.newSession()
    serving_session = spark.newSession()
    output_dir = scratch_path(spark, "marts")
    for name in build.RAW_TABLES:
        read_raw(build_session, data_dir, name).createTempView(name)
    build.build_retail(build_session, Catalog(), output_dir, snapshot=True)

    build.register_models(serving_session, output_dir)
    required_tables = ("fct_orders", "stg_order_items", "dim_customers", "dim_products")
    return sales.build_order_list(*map(serving_session.table, required_tables))


def retail_scheduled_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse pipeline for each load of order changes and return the run log."""
    loads = read_raw(spark, data_dir, "order_loads")
    items = stg_order_items(spark, data_dir)
    extracts = read_raw(spark, data_dir, "customer_extracts")
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for loaded_at in distinct_times(loads, "loaded_at"):
        warehouse.run(loads, items, extracts, loaded_at)
    return warehouse.read_log()


def customers_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customers unchanged, using their declared schema."""
    return read_raw(spark, data_dir, "raw_customers")


def customers_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of customers that have an email."""
    raw_customers = read_raw(spark, data_dir, "raw_customers")
    return build.store_customers_with_email(
        raw_customers, scratch_path(spark, "retail")
    )


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer staging table."""
    raw_customers = read_raw(spark, data_dir, "raw_customers")
    return build.store_staged_customers(raw_customers, scratch_path(spark, "retail"))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged products."""
    return models.stage_products(read_raw(spark, data_dir, "raw_products"))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders, with ``order_date`` parsed as a date."""
    return models.stage_orders(read_raw(spark, data_dir, "raw_orders"))


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order line items."""
    return models.stage_order_items(read_raw(spark, data_dir, "raw_order_items"))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the stored staging table."""
    return models.build_customer_dimension(stg_customers(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return models.build_product_dimension(stg_products(spark, data_dir))


def int_order_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its total in dollars and in cents."""
    return models.enrich_orders(
        stg_orders(spark, data_dir), stg_order_items(spark, data_dir)
    )


def fct_orders_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the order fact table and read it back."""
    fact_table = OrderFact(spark, scratch_path(spark, "fct_orders"))
    fact_table.rebuild(_load_order_facts(spark, data_dir))
    return fact_table.read()


def fct_orders_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after merging each load from the watermark onward."""
    return _merge_loads(spark, data_dir, lookback_days=0).drop("merged_at")


def fct_orders_lookback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after merging each load with a seven-day lookback window."""
    return _merge_loads(spark, data_dir, lookback_days=7)


def fct_orders_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing or stale after incremental merges."""
    fresh_facts = latest_facts(
        read_raw(spark, data_dir, "order_loads"), stg_order_items(spark, data_dir)
    )
    return audit_drift(fct_orders_incremental_merge(spark, data_dir), fresh_facts)


def fct_orders_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order facts deduplicated to one row per order."""
    raw_orders = read_raw(spark, data_dir, "raw_orders")
    return models.build_deduplicated_order_facts(
        raw_orders, stg_order_items(spark, data_dir)
    )


def order_status_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status lookup table and report which order statuses it covers."""
    statuses = build.store_order_statuses(spark, scratch_path(spark, "retail"))
    return quality.compute_status_coverage(
        read_raw(spark, data_dir, "raw_orders"), statuses
    )


def customer_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each extract in order and return the stored SCD Type 2 customer history."""
    extracts = read_raw(spark, data_dir, "customer_extracts")
    history = CustomerHistory(spark, scratch_path(spark, "customers"))
    for extracted_at in _get_run_times(extracts, "extracted_at"):
        history.apply_extract(
            extracts.filter(F.col("extracted_at") == instant(extracted_at)),
            extracted_at,
        )
    return history.read().drop("end_reason")


def customer_history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill customer history, expiring deleted customers and reopening any that reappear."""
    rules = replace(CUSTOMER_RULES, close_missing=True)
    history = CustomerHistory(spark, scratch_path(spark, "customers"), rules)
    history.backfill(read_raw(spark, data_dir, "customer_extracts"))
    return history.read().select(rules.key, *rules.tracked, *VALIDITY_COLUMNS)


def customer_history_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, rejected, new, changed and missing record counts for each history run."""
    return CUSTOMER_RULES.run_log(_read_tracked_extracts(spark, data_dir))


def customer_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current version and version count."""
    history = CUSTOMER_RULES.replay(read_raw(spark, data_dir, "customer_extracts"))
    return customer_history.current_versions(history)


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions valid at each timestamp in ``HISTORY_LOOKUPS``."""
    return get_versions_as_of(
        _build_customer_history(spark, data_dir), *HISTORY_LOOKUPS
    ).drop("end_reason")


def customer_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between states."""
    return customer_history.count_state_moves(_build_customer_history(spark, data_dir))


def orders_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's city and state as of the order date."""
    return customer_history.with_location_at_order_date(
        _load_order_facts(spark, data_dir), _build_customer_history(spark, data_dir)
    )


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check on the marts."""
    facts = materialize(_load_order_facts(spark, data_dir))
    return quality.check_marts(
        _load_customer_dimension(spark, data_dir), facts
    ).outcomes


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a null ``customer_id``."""
    return checks.find_null_keys(
        _load_customer_dimension(spark, data_dir), "customer_id"
    ).drop("customer_id")


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the marts."""
    return quality.find_duplicate_mart_keys(
        _load_customer_dimension(spark, data_dir), _load_order_facts(spark, data_dir)
    )


def check_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order facts with no match in the customer dimension."""
    return checks.find_orphan_rows(
        _load_order_facts(spark, data_dir),
        _load_customer_dimension(spark, data_dir),
        "customer_id",
    )


def check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order facts with a negative total."""
    return checks.find_negative_values(
        _load_order_facts(spark, data_dir), "order_amount"
    )


def order_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of the raw orders at noon on three consecutive days."""
    return quality.check_order_freshness(
        read_raw(spark, data_dir, "raw_orders"), *FRESHNESS_CHECKS
    )


def order_line_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders without line items, and line items with an unknown order or product."""
    return quality.audit_join_losses(
        stg_orders(spark, data_dir),
        stg_order_items(spark, data_dir),
        stg_products(spark, data_dir),
    )


def raw_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality and skew for every column of the raw retail tables."""
    return checks.profile_tables(
        {name: read_raw(spark, data_dir, name) for name in build.RAW_TABLES}
    )


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, buyers and revenue, with rolling and cumulative totals."""
    return sales.compute_daily_trend(_load_order_facts(spark, data_dir))


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, state and category, with all subtotals."""
    return sales.build_dashboard_cube(
        stg_orders(spark, data_dir),
        stg_order_items(spark, data_dir),
        _load_customer_dimension(spark, data_dir),
        dim_products(spark, data_dir),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return sales.get_top_products(
        stg_orders(spark, data_dir),
        stg_order_items(spark, data_dir),
        dim_products(spark, data_dir),
    )


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of order value by month and status."""
    return sales.compute_amount_quantiles(_load_order_facts(spark, data_dir))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of order status transitions."""
    return order_changes.compute_status_durations(
        read_raw(spark, data_dir, "order_loads")
    )


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status per day."""
    return order_changes.compute_daily_backlog(read_raw(spark, data_dir, "order_loads"))


def order_lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of order changes that merges capture for each lookback window size."""
    loads = read_raw(spark, data_dir, "order_loads")
    return order_changes.compute_lookback_coverage(
        loads, stg_order_items(spark, data_dir)
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime value and RFM scores from 1 to 5."""
    return customers.compute_rfm_scores(_load_order_facts(spark, data_dir))


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyers and revenue for each signup-month cohort."""
    return customers.compute_cohort_revenue(
        _load_order_facts(spark, data_dir), _load_customer_dimension(spark, data_dir)
    )


def customer_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared current or historical email addresses."""
    return customers.cluster_accounts_by_email(
        read_raw(spark, data_dir, "raw_customers"),
        read_raw(spark, data_dir, "customer_extracts"),
    )


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again within four weeks."""
    return customers.predict_repeat_purchases(
        stg_orders(spark, data_dir), PREDICT_REPEATS_FROM
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most frequently co-purchased products."""
    return products.find_frequent_pairs(_load_baskets(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to five products that appear in at least five orders."""
    return products.find_frequent_itemsets(_load_baskets(spark, data_dir))


def product_anchor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank in the co-purchase graph."""
    return products.compute_product_pagerank(_load_baskets(spark, data_dir))


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return products.predict_categories(dim_products(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unpurchased products for each customer."""
    orders = stg_orders(spark, data_dir)
    items = stg_order_items(spark, data_dir)
    return recommendations.recommend_products(orders, items, RECOMMEND_FROM)


def _load_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.order_facts(
        read_raw(spark, data_dir, "raw_orders"),
        read_raw(spark, data_dir, "raw_order_items"),
    )


def _load_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    staged_customers = models.stage_customers(
        read_raw(spark, data_dir, "raw_customers")
    )
    return models.build_customer_dimension(staged_customers)


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return products.build_order_baskets(stg_order_items(spark, data_dir))


def _read_tracked_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    extracts = read_raw(spark, data_dir, "customer_extracts")
    return extracts.select(CUSTOMER_RULES.key, *CUSTOMER_RULES.tracked, "extracted_at")


def _build_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return CUSTOMER_RULES.replay(_read_tracked_extracts(spark, data_dir))


def _merge_loads(spark: SparkSession, data_dir: str, lookback_days: int) -> DataFrame:
    loads = read_raw(spark, data_dir, "order_loads")
    items = stg_order_items(spark, data_dir)
    fact_table = OrderFact(spark, scratch_path(spark, "fct_orders"))
    for loaded_at in _get_run_times(loads, "loaded_at"):
        fact_table.apply_load(loads, items, loaded_at, lookback_days)
    return fact_table.read()


def _get_run_times(batches: DataFrame, timestamp_col: str) -> list[datetime]:
    """Return sorted batch timestamps, or the epoch if empty so one run still creates the table."""
    return distinct_times(batches, timestamp_col) or [from_micros(0)]
