"""Read raw tables from a catalog or from ``<folder>/<name>.parquet`` (a file or directory)."""

from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from retailmart.sources.files import Location
from retailmart.workspace import scratch_path

_CUSTOMER_SCHEMA = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "city": "string",
    "state": "string",
    "signup_date": "string",
}
_ORDER_SCHEMA = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "string",
    "status": "string",
    "updated_at": "timestamp",
}

SCHEMAS = {
    "raw_events": {
        "event_id": "string",
        "user_id": "string",
        "event_type": "string",
        "timestamp": "string",
        "session_id": "string",
        "landed_at": "timestamp",
    },
    "event_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "line": "string",
    },
    "metric_lines": {"line_id": "bigint", "prefix": "string", "line": "string"},
    "raw_customers": _CUSTOMER_SCHEMA,
    "customer_extracts": {**_CUSTOMER_SCHEMA, "extracted_at": "timestamp"},
    "raw_products": {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
    },
    "raw_orders": _ORDER_SCHEMA,
    "order_loads": {"change_id": "bigint", **_ORDER_SCHEMA, "loaded_at": "timestamp"},
    "raw_order_items": {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "price": "decimal(12,2)",
    },
    "doc_files": {"path": "string", "content": "string", "modified_at": "timestamp"},
    "search_requests": {
        "request_id": "bigint",
        "q": "string",
        "k": "int",
        "requested_at": "timestamp",
    },
    "stop_words": {"word": "string"},
}


@dataclass(frozen=True)
class Catalog:
    """Raw tables registered in the Spark catalog under ``schema`` (default: the current schema)."""

    schema: str = ""


def read_raw(spark: SparkSession, source: str | Catalog, name: str) -> DataFrame:
    """Read a raw table from a directory or catalog and cast it to its declared schema.

    Applying the schema on read would silently fill missing columns with nulls, so the source
    columns are validated against it instead.
    """
    if isinstance(source, Catalog):
        df = spark.table(f"{source.schema}.{name}" if source.schema else name)
    else:
        df = spark.read.parquet(f"{source}/{name}.parquet")
    source_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in SCHEMAS[name] if column not in source_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{name} in {source} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in SCHEMAS[name].items()
        )
    )


def stream_raw(
    spark: SparkSession, raw_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table's files as a stream with its declared schema."""
    schema = ", ".join(f"`{column}` {dtype}" for column, dtype in SCHEMAS[name].items())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob; the braces turn the path into a glob.
    return reader.parquet(f"{raw_dir}/{{{name}.parquet}}")


def read_order_statuses(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the order status lookup CSV, defaulting to the one bundled with the package."""
    if path is None:
        # Executors cannot read files inside the installed package, so copy it to shared storage.
        path = f"{scratch_path(spark, 'lookup')}/order_status.csv"
        bundled_csv = (
            files(__package__).joinpath("order_status.csv").read_text(encoding="utf-8")
        )
        Location(spark.sparkContext, path).create_text(bundled_csv)
    return spark.read.csv(
        path,
        "status string, description string",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
