"""Store intermediate results on shared cluster storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from retailmart.sources.files import Location

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="retailmart-"))
    return context.getCheckpointDir()


@cache
def _get_application_dir(context: SparkContext, shared: str) -> str:
    """Return the application's scratch directory, created on first use and deleted on exit."""
    return Location(context, shared).make_temporary_child("retailmart").url


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the active ``scratch_scope`` or application exits."""
    parent_dir = _active_scope.get() or _get_application_dir(
        spark.sparkContext, get_checkpoint_dir(spark)
    )
    return f"{parent_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate across runs."""
    checkpoint_dir = Location(spark.sparkContext, get_checkpoint_dir(spark))
    with checkpoint_dir.temporary_child("retailmart") as scratch_dir:
        token = _active_scope.set(scratch_dir.url)
        try:
            yield
        finally:
            _active_scope.reset(token)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so downstream
    joins broadcast the result only if it is actually small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
