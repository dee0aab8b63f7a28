"""Read and write daily metrics stored as JSON Lines under ``<folder>/<prefix>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.functions.evaluation import evaluate_once
from retailmart.functions.json_text import extract_json_integer, parse_json_object
from retailmart.functions.text import strip
from retailmart.sources.files import Location
from retailmart.sources.tables import Table, empty_dataframe

# The default prefix and fixed file name where downstream readers expect the metrics.
DEFAULT_PREFIX = "aggregates"
METRICS_FILE_NAME = "metrics_by_day.jsonl"

# Counts are parsed individually, so a type mismatch in one does not invalidate the whole record.
LABEL_FIELDS = {"event_date": "string", "event_type": "string"}
COUNT_FIELDS = ("event_count", "unique_users")


def get_metrics_location(folder: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Return the metrics path under ``prefix``, which may be empty."""
    return "/".join(
        part
        for part in (folder.rstrip("/"), prefix.strip("/"), METRICS_FILE_NAME)
        if part
    )


def publish_metrics(metrics_df: DataFrame, location: str) -> None:
    """Overwrite the metrics at ``location`` with JSON Lines sorted by event date and type."""
    sorted_df = metrics_df.orderBy("event_date", "event_type")
    lines_df = sorted_df.select(
        F.to_json(F.struct(*LABEL_FIELDS, *COUNT_FIELDS)).alias("line")
    )
    Table(metrics_df.sparkSession, location, file_format="text").replace(lines_df)


def read_metric_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw lines from a published table or plain JSON Lines files; empty if neither exists."""
    table = Table(spark, location, file_format="text")
    if table.exists():
        return table.read()
    if any(Location(spark.sparkContext, location).entries("*", files_only=True)):
        return spark.read.text(location, lineSep="\n").toDF("line")
    return empty_dataframe(spark, StructType().add("line", "string"))


def parse_metric_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the four parsed metric fields, ``is_record`` and ``malformed_line``."""
    record = F.col("record")
    return lines_df.withColumn(
        "record", evaluate_once(parse_json_object("line", LABEL_FIELDS))
    ).select(
        *(name for name in lines_df.columns if name != "line"),
        "record.event_date",
        "record.event_type",
        *(
            F.when(record.isNotNull(), extract_json_integer("line", c)).alias(c)
            for c in COUNT_FIELDS
        ),
        record.isNotNull().alias("is_record"),
        F.when(record.isNull() & (strip("line") != ""), F.col("line")).alias(
            "malformed_line"
        ),
    )


def select_metric_records(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row for each parsed line that is a JSON object."""
    return parsed_df.filter("is_record").drop("is_record", "malformed_line")


def read_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Read the metrics at ``location`` as typed rows."""
    return select_metric_records(parse_metric_lines(read_metric_lines(spark, location)))
