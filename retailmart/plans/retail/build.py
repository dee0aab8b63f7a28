"""Build ten queryable retail models from four raw tables, persisting three of the models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.money import MONEY_TYPE, sum_amount
from retailmart.operators.joins import union_all
from retailmart.plans.retail import models
from retailmart.plans.retail.order_fact import OrderFact
from retailmart.sources.files import Location
from retailmart.sources.manifests import commit_manifest, read_latest_manifest
from retailmart.sources.raw import Catalog, read_order_statuses, read_raw
from retailmart.sources.tables import Table, publish
from retailmart.workspace import run_in_parallel

RAW_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items")


def build_retail(
    spark: SparkSession,
    source: str | Catalog,
    output_folder: str,
    incremental: bool = False,
    snapshot: bool = False,
) -> dict[str, DataFrame]:
    """Build all models from a raw folder or catalog and return them as ``register_models`` does.

    All raw tables are validated before anything is written. With ``incremental``, an existing order
    fact table is merged from its high-water mark instead of being rebuilt. Models that are not
    persisted are views over the raw tables. With ``snapshot``, they read a persisted copy instead
    and are unaffected by later source changes.
    """
    raw_tables = {name: read_raw(spark, source, name) for name in RAW_TABLES}
    fact = OrderFact(spark, f"{output_folder}/fct_orders")
    customers, _, orders, items = raw_tables.values()
    snapshot_tasks = [
        partial(publish, df, f"{output_folder}/{name}")
        for name, df in raw_tables.items()
    ]
    run_in_parallel(
        spark,
        lambda: store_staged_customers(customers, output_folder),
        lambda: store_customers_with_email(customers, output_folder),
        lambda: fact.update(orders, items, full_refresh=not incremental),
        *(snapshot_tasks if snapshot else []),
    )
    manifest_dir = Location(spark.sparkContext, f"{output_folder}/builds")
    source_info = (
        {"schema": source.schema} if isinstance(source, Catalog) else {"folder": source}
    )
    version = read_latest_manifest(manifest_dir).get("version", 0) + 1
    commit_manifest(
        manifest_dir, {"version": version, "snapshot": snapshot, **source_info}
    )
    return (
        register_models(spark, output_folder)
        if snapshot
        else _register_views(spark, raw_tables, output_folder)
    )


def register_models(spark: SparkSession, output_folder: str) -> dict[str, DataFrame]:
    """Register the ten models of an existing build as temporary views and return them by name.

    Nothing is rebuilt or written.
    """
    manifest = read_latest_manifest(
        Location(spark.sparkContext, f"{output_folder}/builds")
    )
    if not manifest:
        raise FileNotFoundError(f"No build has finished in {output_folder}")
    if manifest["snapshot"]:
        raw_tables = {
            name: Table(spark, f"{output_folder}/{name}").read() for name in RAW_TABLES
        }
    else:
        source = manifest.get("folder") or Catalog(manifest["schema"])
        raw_tables = {name: read_raw(spark, source, name) for name in RAW_TABLES}
    return _register_views(spark, raw_tables, output_folder)


def store_staged_customers(raw_customers: DataFrame, output_folder: str) -> DataFrame:
    """Write the staging table that backs the customer dimension."""
    return publish(
        models.stage_customers(raw_customers), f"{output_folder}/stg_customers"
    )


def store_customers_with_email(
    raw_customers: DataFrame, output_folder: str
) -> DataFrame:
    """Write customers with an email and register ``customers_with_email_view`` over the source."""
    customers = models.filter_customers_with_email(raw_customers)
    customers.createOrReplaceTempView("customers_with_email_view")
    return publish(customers, f"{output_folder}/customers_with_email")


def store_order_statuses(
    spark: SparkSession, output_folder: str, csv_path: str | None = None
) -> DataFrame:
    """Load the order status lookup table, overwriting any previous load."""
    return publish(
        read_order_statuses(spark, csv_path), f"{output_folder}/order_status"
    )


def read_marts(spark: SparkSession, output_folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the customer dimension and order fact table from an existing build."""
    staged = Table(spark, f"{output_folder}/stg_customers").read()
    return (
        models.build_customer_dimension(staged),
        OrderFact(spark, f"{output_folder}/fct_orders").read(),
    )


def profile_models(models_by_name: dict[str, DataFrame]) -> DataFrame:
    """Return each model's row count, distinct and null key counts, and total amount.

    The first column of each model is treated as its key.
    """
    return union_all(
        _profile_model(name, model) for name, model in models_by_name.items()
    )


def _register_views(
    spark: SparkSession, raw_tables: dict[str, DataFrame], output_folder: str
) -> dict[str, DataFrame]:
    customers = Table(spark, f"{output_folder}/stg_customers").read()
    products = models.stage_products(raw_tables["raw_products"])
    orders = models.stage_orders(raw_tables["raw_orders"])
    items = models.stage_order_items(raw_tables["raw_order_items"])
    models_by_name = {
        "customers_copy": raw_tables["raw_customers"],
        "customers_with_email": Table(
            spark, f"{output_folder}/customers_with_email"
        ).read(),
        "stg_customers": customers,
        "stg_products": products,
        "stg_orders": orders,
        "stg_order_items": items,
        "int_order_enriched": models.enrich_orders(orders, items, hot_rows=0),
        "dim_customers": models.build_customer_dimension(customers),
        "dim_products": models.build_product_dimension(products),
        "fct_orders": OrderFact(spark, f"{output_folder}/fct_orders").read(),
    }
    for name, model in models_by_name.items():
        model.createOrReplaceTempView(name)
    return models_by_name


def _profile_model(name: str, model: DataFrame) -> DataFrame:
    key = F.col(model.columns[0])
    amount = (
        sum_amount("order_amount")
        if "order_amount" in model.columns
        else F.lit(None).cast(MONEY_TYPE)
    )
    return model.agg(
        F.lit(name).alias("model"),
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(key.isNull()).alias("null_keys"),
        amount.alias("total_amount"),
    )
