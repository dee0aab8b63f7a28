"""Embeddings packed into bytes, which Spark stores, sorts and shuffles far faster than arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm import ragged
from retailmart.llm.kernels import flatten_list_array, map_batches
from retailmart.operators.joins import filter_not_null

_COMPONENT_BYTE_WIDTHS = {"array<float>": 4, "array<double>": 8}


def pack_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Pack each finite, non-zero ``embedding`` into bytes, returning one row per ``vec_id``.

    Packing is lossless: the result is a struct of the component byte ``width`` and the raw
    ``bytes``. Vectors that share an id are deduplicated by keeping the one whose bytes sort first.
    """
    [(_, input_type)] = vectors.select("embedding").dtypes
    array_type = input_type if input_type in _COMPONENT_BYTE_WIDTHS else "array<double>"
    byte_width = _COMPONENT_BYTE_WIDTHS[array_type]

    def pack(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            values, sizes = flatten_list_array(batch["embedding"])
            is_finite = ragged.segment_sums(np.isfinite(values), sizes) == sizes
            is_valid = is_finite & (ragged.segment_sums(values != 0, sizes) > 0)
            buffers = (ragged.offsets(sizes) * byte_width).astype(
                np.int32
            ), values.astype(f"<f{byte_width}")
            packed = pa.Array.from_buffers(
                pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
            )
            yield batch["vec_id"].filter(is_valid), packed.filter(is_valid)

    typed_vectors = filter_not_null(vectors, "vec_id").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast(array_type).alias("embedding"),
    )
    embedding = F.struct(
        F.lit(byte_width).alias("width"), F.min("bytes").alias("bytes")
    )
    packed = map_batches(typed_vectors, pack, "vec_id long, bytes binary")
    return packed.groupBy("vec_id").agg(embedding.alias("embedding"))


def n_components() -> Column:
    """Return the number of components in a packed ``embedding``."""
    return F.expr("length(embedding.bytes) DIV embedding.width")


def unpack_embeddings(embeddings: pa.StructArray, min_dimensions: int) -> np.ndarray:
    """Unpack embeddings into a zero-padded matrix.

    Each row is scaled by a power of two, which preserves cosine similarity exactly and prevents
    overflow when squaring.
    """
    byte_widths = embeddings.field("width").to_numpy()
    packed = embeddings.field("bytes").to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, packed), np.int64) // byte_widths
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dimensions)))
    for byte_width in np.unique(byte_widths):
        row_mask = byte_widths == byte_width
        value_mask = np.arange(matrix.shape[1]) < (sizes * row_mask)[:, None]
        matrix[value_mask] = np.frombuffer(
            b"".join(packed[row_mask]), f"<f{byte_width}"
        )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class VectorBatch(NamedTuple):
    """A task-local batch of ``pack_valid_vectors`` output, unpacked to one matrix row per vector."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.Table | pa.RecordBatch, min_dimensions: int = 1
    ) -> VectorBatch:
        """Unpack rows of ``vec_id`` and ``embedding``."""
        embeddings = pa.chunked_array(pa.table(batch)["embedding"]).combine_chunks()
        matrix = unpack_embeddings(embeddings, min_dimensions)
        return cls(
            batch["vec_id"].to_numpy(), matrix, np.sqrt((matrix * matrix).sum(axis=1))
        )

    def take(self, indexer: np.ndarray | slice) -> VectorBatch:
        """Return a batch of the vectors selected by ``indexer``."""
        return VectorBatch(self.ids[indexer], self.matrix[indexer], self.norms[indexer])
