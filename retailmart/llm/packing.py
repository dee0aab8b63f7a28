"""Bin-pack document pieces into as few fixed-capacity sequences as possible, without splitting."""

from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.frames import unnest_columns, nest_columns, materialize_with_ids
from retailmart.llm.packing_plan import Lot, build_packing_plan
from retailmart.operators.ranking import with_global_row_number

_SLOT_COLUMNS = (
    "slot_length",
    "first",
    "last",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    n_groups: int = 512,
    small_fraction: float = 1 / 16,
) -> DataFrame:
    """Assign each row a 0-based ``sequence_id`` and ``offset`` based on its ``length``.

    A single packing plan is built from the length histogram of the whole corpus. Lengths above
    ``small_fraction`` of the capacity are rounded up within ``n_groups`` groups, which wastes
    about ``1 / n_groups`` of the space. Pieces are then joined to slots by their global row number
    in length order, so a very common length does not cause task skew.

    Duplicate rows are packed separately. Rows with a null or non-positive length are left
    unassigned, and a length above the capacity raises ``ValueError``. Pieces of equal length are
    assigned in read order. Other columns are preserved unless they share a name with an output
    column, and empty input returns no rows.
    """
    rows = materialize_with_ids(
        nest_columns(pieces, length=F.col("length").cast("long")), "serial"
    )
    lengths = rows.select("length", "serial").filter(F.col("length") > 0)
    overflow_bin = capacity + 1
    histogram = dict(
        lengths.groupBy(F.least("length", F.lit(overflow_bin))).count().collect()
    )
    if overflow_bin in histogram:
        raise ValueError(f"{histogram[overflow_bin]} pieces are longer than {capacity}")

    lots = build_packing_plan(histogram, capacity, n_groups, small_fraction)
    # Safe to broadcast: each length splits at most two lots, so the capacity bounds the slot count.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_slots(lots, histogram)))
    join_condition = F.expr("length = slot_length AND position BETWEEN first AND last")
    assignments = (
        with_global_row_number(lengths, "length", "serial")
        .join(slots, join_condition)
        .selectExpr(
            "serial",
            "first_sequence + (position - first) DIV each AS sequence_id",
            "first_offset + (position - first) % each * length AS offset",
        )
    )
    packed = rows.join(assignments, "serial", "left")
    return unnest_columns(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one training row per ``sequence_id``.

    ``ids`` holds ``n_tokens`` token ids without padding. ``doc_ids`` and ``offsets`` mark piece
    boundaries for attention masks. Sequence ids correlate with piece lengths, so each partition is
    sorted by a hash of the id to make any contiguous range of rows an unbiased sample.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
        .sortWithinPartitions(F.xxhash64("sequence_id"))
    )


def _slots(lots: list[Lot], histogram: Mapping[int, int]) -> pa.Table:
    """Map ranks ``first`` to ``last`` onto consecutive sequences, ``each`` pieces per sequence."""
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=1)))
    slots, sequence_id = [], 0
    for lot in lots:
        offset = 0
        for length, per_sequence in lot.contents:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * lot.count
            slot = (
                length,
                first_rank,
                next_rank[length] - 1,
                per_sequence,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            offset += per_sequence * length
        sequence_id += lot.count
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
