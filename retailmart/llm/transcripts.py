"""Parse raw chat transcripts into turns and render them in a canonical format.

A transcript is one or more rows of ``conv_id``, ``part`` and ``text``. Each row holds whole lines
and ``part`` orders the rows of a transcript. Speaker markers may use any common style or unknown
names, be missing, or be quoted inside a turn; Viterbi decoding picks the most likely segmentation.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm import speaker_model as speakers
from retailmart.llm.frames import store
from retailmart.llm.speaker_model import (
    PHASES,
    ROLES,
    START_STATE,
    NUM_STATES,
    SpeakerModel,
)
from retailmart.operators.joins import lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PARTS_PER_BLOCK = 256
_BLOCK_KEYS = ["conv_id", "block"]


def fit_speaker_model(turns: DataFrame) -> SpeakerModel:
    """Fit a speaker model on transcripts with one raw turn and its true ``role`` per row.

    Parts are numbered from 0. Spark aggregates all lines into a fixed-size table of counts. Rows
    with null text or an unknown role are ignored.
    """
    role_index = F.array_position(F.lit(list(ROLES)), F.col("role")) - 1
    symbols = F.transform(_split_lines(F.col("text")), speakers.symbol)
    content_line_count = F.size(_split_lines(F.rtrim(F.col("text"), F.lit(" \t\r\n"))))
    labelled = turns.filter((role_index >= 0) & F.col("text").isNotNull()).select(
        "conv_id",
        "part",
        role_index.alias("role"),
        symbols.alias("symbols"),
        content_line_count.alias("spoken"),
    )

    def state_at(line_index: Column) -> Column:
        body_phase = F.when(line_index < F.col("spoken"), speakers.CONTINUES).otherwise(
            speakers.PAUSES
        )
        return F.col("role") * len(PHASES) + F.when(
            line_index == 0, speakers.OPENS
        ).otherwise(body_phase)

    block_window = Window.partitionBy("conv_id", _block_index(_PARTS_PER_BLOCK))
    ordered_window = block_window.orderBy("part", "role", "symbols", "spoken")
    previous_end_state = F.lag(state_at(F.size("symbols") - 1)).over(ordered_window)
    line_index = F.col("number")
    counts = (
        labelled.withColumn(
            "before",
            F.when(F.col("part") == 0, START_STATE).otherwise(previous_end_state),
        )
        .select(
            "role",
            "spoken",
            "before",
            F.posexplode("symbols").alias("number", "symbol"),
        )
        .groupBy(
            F.when(line_index == 0, F.col("before"))
            .otherwise(state_at(line_index - 1))
            .alias("previous"),
            state_at(line_index).alias("state"),
            "symbol",
        )
        .count()
    )
    return SpeakerModel.from_counts(counts.collect())


def recover_turns(
    transcripts: DataFrame, model: SpeakerModel, parts_per_block: int = _PARTS_PER_BLOCK
) -> DataFrame:
    """Return one row per turn: ``conv_id``, 0-based ``turn``, ``role``, ``text`` and ``rendered``.

    ``text`` is stripped of its marker and surrounding whitespace. No task holds more than
    ``parts_per_block`` parts of a transcript, but the decoded path is still globally optimal.

    Rows with null text are ignored and a blank transcript has no turns. Identical rows are
    deduplicated, other rows with the same part number are ordered by text, and a null part
    sorts first. Rows with a null ``conv_id`` form one transcript. Other columns are dropped,
    and empty input returns no rows.
    """
    parts = transcripts.select(
        "conv_id", "part", "text", _block_index(parts_per_block).alias("block")
    )
    # Detect multi-block transcripts from the keys alone, so only their text is materialized.
    span_flags = parts.groupBy("conv_id").agg(
        (F.min("block") < F.max("block")).alias("is_long")
    )
    long_conv_ids = store(span_flags.filter("is_long"))
    short_conv_blocks = _blocks(
        lookup(parts, long_conv_ids, "conv_id", "left_anti", match_nulls=True)
    )
    short_conv_decoded = _with_default_boundary_states(short_conv_blocks).withColumns(
        {"states": _viterbi_decode(model.steps, "symbols"), "turns_before": F.lit(0)}
    )
    long_conv_blocks = store(
        _blocks(lookup(parts, long_conv_ids, "conv_id", "left_semi", match_nulls=True))
    )
    ordered_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    long_conv_turns = (
        _split_turn_segments(
            _decode_across_blocks(long_conv_blocks, model, max(parts_per_block, 2))
        )
        .groupBy("conv_id", "turn", "role")
        .agg(F.array_join(ordered_texts, "\n").alias("text"))
    )
    return (
        _split_turn_segments(short_conv_decoded)
        .drop("block")
        .unionByName(long_conv_turns)
        .withColumn("text", F.btrim("text", F.lit(" \t\r\n")))
        .withColumn("rendered", render_turn(F.col("role"), F.col("text")))
    )


def render_turn(role: Column, text: Column) -> Column:
    """Wrap a turn in control tokens, escaping any such tokens in the text by inserting spaces."""
    escaped_text = F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(
        F.lit(TURN_START), role, F.lit("\n"), escaped_text, F.lit(f"{TURN_END}\n")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\r?\n")


def _block_index(parts_per_block: int) -> Column:
    return F.coalesce(F.floor(F.col("part") / parts_per_block), F.lit(-(2**62)))


def _blocks(parts: DataFrame) -> DataFrame:
    """Group parts into blocks of ``lines`` and their ``symbols``, dropping blank blocks."""
    sorted_parts = F.sort_array(F.collect_set(F.struct("part", "text")))
    return (
        parts.filter(F.col("text").isNotNull())
        .groupBy(*_BLOCK_KEYS)
        .agg(_split_lines(F.array_join(sorted_parts["text"], "\n")).alias("lines"))
        .filter(F.exists("lines", lambda line: line.rlike(r"\S")))
        .withColumn("symbols", F.transform("lines", speakers.symbol))
    )


def _with_default_boundary_states(blocks: DataFrame) -> DataFrame:
    """Set ``before`` to the start state and leave ``last`` unconstrained, for whole transcripts."""
    return blocks.withColumns(
        {"before": F.lit(START_STATE), "last": F.lit(None).cast("int")}
    )


def _viterbi_decode(get_steps: Callable, column: str) -> Column:
    def decode(
        values: pa.Array, previous_states: pa.Array, final_states: pa.Array
    ) -> pa.Array:
        steps = (get_steps(row.values.to_numpy()) for row in values)
        paths = map(
            speakers.viterbi,
            steps,
            previous_states.to_pylist(),
            final_states.to_pylist(),
        )
        return pa.array(paths, pa.list_(pa.int32()))

    return F.arrow_udf(decode, "array<int>").asNondeterministic()(
        column, "before", "last"
    )


def _reduce_to_transfer_matrix(get_steps: Callable, column: str) -> Column:
    def reduce_steps(values: pa.Array) -> pa.Array:
        steps = (get_steps(row.values.to_numpy()) for row in values)
        return pa.array(
            [speakers.compute_transfer_matrix(block).ravel() for block in steps]
        )

    return F.arrow_udf(reduce_steps, "array<double>")(column).alias("step")


def _decode_across_blocks(
    blocks: DataFrame, model: SpeakerModel, fan_in: int
) -> DataFrame:
    """Decode multi-block transcripts in parallel, adding ``states`` and ``turns_before``."""
    boundary_states = _compute_boundary_states(
        blocks.select(*_BLOCK_KEYS, _reduce_to_transfer_matrix(model.steps, "symbols")),
        fan_in,
    )
    with_boundaries = lookup(blocks, boundary_states, _BLOCK_KEYS, match_nulls=True)
    decoded = store(
        with_boundaries.withColumn("states", _viterbi_decode(model.steps, "symbols"))
    )
    turn_start_count = F.size(F.filter("states", _is_turn_start))
    # The window only has to stream over one count per block.
    running_total = F.sum("opened").over(Window.partitionBy("conv_id").orderBy("block"))
    turn_counts = decoded.select(*_BLOCK_KEYS, turn_start_count.alias("opened"))
    turn_counts = turn_counts.withColumn(
        "turns_before", running_total - F.col("opened")
    )
    return lookup(decoded, turn_counts, _BLOCK_KEYS, match_nulls=True)


def _compute_boundary_states(blocks: DataFrame, fan_in: int) -> DataFrame:
    """Compute each block's ``before`` and ``last`` states from the transfer matrices in ``step``.

    Groups of blocks are recursively reduced to transfer matrices until each transcript is one group.
    """

    def to_matrices(scores: np.ndarray) -> np.ndarray:
        return scores.reshape(-1, NUM_STATES + 1, NUM_STATES)

    members = F.sort_array(F.collect_list(F.struct("block", "step")))
    groups = store(
        blocks.groupBy("conv_id", F.expr(f"block DIV {fan_in}"))
        .agg(members["block"], F.flatten(members["step"]))
        .toDF(*_BLOCK_KEYS, "members", "steps")
    )
    if groups.groupBy("conv_id").count().filter(F.col("count") > 1).isEmpty():
        with_boundaries = _with_default_boundary_states(groups)
    else:
        group_boundaries = _compute_boundary_states(
            groups.select(
                *_BLOCK_KEYS, _reduce_to_transfer_matrix(to_matrices, "steps")
            ),
            fan_in,
        )
        with_boundaries = lookup(
            groups, group_boundaries, _BLOCK_KEYS, match_nulls=True
        )
    previous_states = F.slice(
        F.array_prepend("path", F.col("before")), 1, F.size("path")
    )
    return store(
        with_boundaries.withColumn("path", _viterbi_decode(to_matrices, "steps"))
        .select("conv_id", F.inline(F.arrays_zip("members", previous_states, "path")))
        .toDF(*_BLOCK_KEYS, "before", "last")
    )


def _is_turn_start(state: Column) -> Column:
    return state % len(PHASES) == speakers.OPENS


def _split_turn_segments(blocks: DataFrame) -> DataFrame:
    """Split decoded blocks at turn starts. Lines before the first start continue an earlier turn."""
    turn_starts = F.transform(
        "states", lambda state, line_index: F.when(_is_turn_start(state), line_index)
    )

    def build_segment(start: Column, end: Column) -> Column:
        text = F.array_join(F.slice("lines", start + 1, end - start), "\n")
        role = F.lit(list(ROLES))[(F.col("states")[start] / len(PHASES)).cast("int")]
        return F.struct(F.when(start < end, role).alias("role"), text.alias("text"))

    starts = F.array_prepend("cuts", 0)
    ends = F.array_append("cuts", F.size("lines"))
    segments = F.posexplode(F.zip_with(starts, ends, build_segment)).alias(
        "number", "stretch"
    )
    segment_index = F.col("number")
    text = F.col("stretch.text")
    return (
        blocks.withColumn("cuts", F.array_compact(turn_starts))
        .select("conv_id", "block", "turns_before", segments)
        .select(
            "conv_id",
            "block",
            (F.col("turns_before") + segment_index - 1).cast("long").alias("turn"),
            "stretch.role",
            F.when(segment_index > 0, speakers.strip_speaker_marker(text))
            .otherwise(text)
            .alias("text"),
        )
        .filter(F.col("role").isNotNull() & (F.col("turn") >= 0))
    )
