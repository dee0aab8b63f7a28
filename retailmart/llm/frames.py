"""Shared helpers for materializing and reshaping DataFrames in the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up upstream shuffle files.

    This limits shuffle disk usage to that of the largest step, rather than the sum of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a unique id to each row and materialize the result so retries cannot change the ids."""
    return store(rows.withColumn(id_column, F.monotonically_increasing_id()))


def document_key() -> Column:
    """Return the composite key that identifies and orders documents: id, then text hash."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("version"))


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased)


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns.update(
        {name: column.alias(name) for name, column in result_columns.items()}
    )
    return rows.select(*columns.values())
