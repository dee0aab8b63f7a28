"""SparkSession factory and default configuration for the project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Repeated and iterative jobs reuse the same plans, so cache more of their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("retailmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
