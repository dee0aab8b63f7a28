"""Run NumPy kernels on size-limited batches of rows inside Spark tasks.

A kernel returns one NumPy array, Arrow array or list for each column of its declared schema.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailmart.llm.ragged import (
    offsets,
    run_start_mask,
    iter_weighted_slices,
    segment_sums,
)

# Kernel arrays are tens of times larger than the input text and perform best in the CPU cache.
_TEXT_BYTES_AT_A_TIME = 512 * 1024


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values, reinterpreting uint64 as int64 for Spark."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), _to_signed(values))


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of an Arrow list array. Null lists count as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), sizes


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks limited by the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in iter_weighted_slices(
            _byte_lengths(batch["text"]), _TEXT_BYTES_AT_A_TIME
        ):
            yield batch[chunk]


def make_text_udf(
    kernel: Callable[..., Sequence], schema: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in a struct-returning Arrow UDF whose first argument is a text column."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                kernel(*(column[chunk] for column in columns)), arrow_schema
            )
            for chunk in iter_weighted_slices(
                _byte_lengths(columns[0]), _TEXT_BYTES_AT_A_TIME
            )
        ]
        _release_unused_memory()
        return pa.concat_batches(results).to_struct_array()

    # Mark as nondeterministic, or the optimizer re-evaluates the UDF in every filter on its result.
    return F.arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches. It may yield any number of rows."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        )
        _release_unused_memory()

    return rows.mapInArrow(apply, schema)


def map_cells(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``cell``, sort each cell by ``order`` and apply ``kernel``.

    Each kernel call receives many complete cells and their sizes, amortizing the overhead of small
    cells. The caller is responsible for bounding the cell size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, sizes in _rebatch_by_cell(batches):
            has_text = "text" in batch.schema.names
            weights = (
                segment_sums(_byte_lengths(batch["text"]), sizes) if has_text else sizes
            )
            bounds = offsets(sizes)
            for chunk in iter_weighted_slices(weights, _TEXT_BYTES_AT_A_TIME):
                yield kernel(
                    batch[bounds[chunk.start] : bounds[chunk.stop]], sizes[chunk]
                )

    return map_batches(
        rows.repartition("cell").sortWithinPartitions("cell", *order), apply, schema
    )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_start_mask(batch["cell"].to_numpy()))
        yield batch[: starts[-1]], np.diff(starts)
        pending = [batch[starts[-1] :]]
    for last_cell in pending:
        yield last_cell, np.array([last_cell.num_rows])


def _release_unused_memory() -> None:
    """Return unused memory to the OS so reused workers do not hold their peak usage while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_signed(values):
    is_unsigned = isinstance(values, np.ndarray) and values.dtype == np.uint64
    return values.view(np.int64) if is_unsigned else values


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_signed(column) for column in columns], schema=arrow_schema
    )
