"""Exports with deterministic serialization, so that they can be compared and checksummed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.json_text import to_canonical_json
from retailmart.sources.tables import Table


def to_sorted_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``line`` of ASCII JSON with sorted keys and explicit nulls."""
    return df.select(to_canonical_json(F.struct("*"), df.schema).alias("line"))


def export_sorted_json(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the export at ``root`` with ``df`` as key-sorted JSON lines, and read it back."""
    export = Table(df.sparkSession, root, file_format="text")
    export.replace(to_sorted_json_lines(df))
    return export.read()
