"""Helpers for building small inputs and for comparing results with DuckDB."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailmart.sources.files import Location
from retailmart.sources.raw import SCHEMAS


def data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{raw_dir}/{name}.parquet'")
    return connection


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema. Naive datetimes are UTC."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def get_raw_schema(table: str) -> str:
    """Return the declared schema of a raw table as a DDL string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def create_raw_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples using a raw table's schema."""
    return create_df(spark, get_raw_schema(table), rows)


def write_raw_tables(raw_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all raw tables as Parquet; those missing from ``tables`` are written empty."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        arrow_table = create_arrow_table(get_raw_schema(name), tables.get(name, []))
        pq.write_table(arrow_table, raw_dir / f"{name}.parquet")
    return str(raw_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps as naive UTC."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats, which may differ slightly, only break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert_equal_rows(collect_sorted_rows(df), expected)


def assert_equal_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_duckdb(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that the DataFrame has the same columns and rows as a DuckDB query."""
    assert df.columns == list(expected.columns)
    assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after a collect, this is the final executed plan."""
    # ``explain`` can only print, and capturing stdout is not thread-safe.
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files created for the tables ``action`` writes."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    original_write = DataFrameWriter.parquet
    sizes = {}

    def list_shuffle_files() -> set[Path]:
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    def write_and_measure(writer: DataFrameWriter, *args, **kwargs) -> None:
        original_write(writer, *args, **kwargs)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    existing_files = list_shuffle_files()
    with patch.object(DataFrameWriter, "parquet", write_and_measure):
        action()
    return sum(sizes.values())


@contextmanager
def watching_writes(look: Callable[[str], None]) -> Iterator[None]:
    """Call ``look`` with the physical plan of each write in the block, including scratch tables."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        look(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield


def get_pushed_filters(plans: Iterable[str], column: str) -> list[str]:
    """Return the filters pushed down to each scan in the plans that reads the column."""
    return re.findall(
        rf"(PushedFilters: .*\n|)ReadSchema: .*\b{column}:", "\n".join(plans)
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_before_commit(table: str = "") -> Iterator[None]:
    """Inject and expect a failure after a table's files are written but before the commit."""
    create_text = Location.create_text

    def fail_on_commit(location: Location, text: str) -> None:
        if f"{table}/versions/" in location.url:
            raise RuntimeError("stopped by the test")
        create_text(location, text)

    with patch.object(Location, "create_text", fail_on_commit), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
