"""Evaluate document quality using compression ratios.

The compression ratio of prose falls in a band that depends mostly on its length. Text far below
the band is repetitive, and text far above it is noise, such as encoded data. Anomalies can average
out in a long text, so its chunks are checked as well. The default bands are wide enough for any
prose; ``calibrate`` raises their lower bounds (floors) to fit a specific corpus.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm import ragged
from retailmart.llm.frames import unnest_columns, nest_columns, store
from retailmart.llm.kernels import make_text_udf
from retailmart.llm.words import WordSpans, reduce_sliding_windows

# (text length in bytes, min ratio, max ratio) accepted for prose. The bands allow for scripts with
# two and three bytes per character, which compress better and worse respectively.
PROSE_COMPRESSION_BANDS = (
    (64, 0.55, 1.30),
    (256, 0.40, 1.05),
    (1024, 0.30, 0.77),
    (4096, 0.25, 0.68),
    (16_384, 0.22, 0.60),
    (1_048_576, 0.16, 0.55),
)

_ZSTD_LEVEL = 3
_REPEAT_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = "ratio double, chunks array<double>, family long"

_STRATA_PER_DOUBLING = 4
_STRATA_PER_SCRIPT = 1000
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# A stratum's floor is at least this fraction below its median ratio, however low the variance.
_MIN_MARGIN = 0.05
# A floor estimated from n texts is lowered by this value divided by n.
_SMALL_SAMPLE_MARGIN = 0.5
# Minimum sample size for a stratum to be a donor in floor smoothing, and the donors required.
_MIN_STRATUM_SAMPLES = 30
_NUM_DONOR_STRATA = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    ``floors`` and ``chunk_floors`` map strata to minimum compression ratios for texts and chunks.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 30
    floors: Mapping[int, float] = field(default_factory=dict)
    chunk_floors: Mapping[int, float] = field(default_factory=dict)

    def band(self, n_bytes: Column) -> tuple[Column, Column]:
        """Return the minimum and maximum ratio for a length, interpolated on a log scale."""
        _, low, high = map(F.lit, self.bands[0])
        for (start, low_0, high_0), (end, low_1, high_1) in zip(
            self.bands, self.bands[1:]
        ):
            clamped = F.least(F.greatest(n_bytes, F.lit(start)), F.lit(end))
            weight = F.log(clamped / start) / math.log(end / start)
            low = low + weight * (low_1 - low_0)
            high = high + weight * (high_1 - high_0)
        return low, high

    def floor(self, stratum: Column) -> Column:
        """Return a stratum's calibrated minimum ratio, or null if it has none."""
        return _lookup_stratum_floor(self.floors, stratum)

    def chunk_floor(self, stratum: Column) -> Column:
        """Return a stratum's calibrated minimum chunk ratio, or null if it has none."""
        return _lookup_stratum_floor(self.chunk_floors, stratum)


@dataclass(frozen=True)
class QualityMetrics:
    """Per-document counts and compression ratios, computed with a chunk size of ``chunk_bytes``."""

    rows: DataFrame
    chunk_bytes: int


def materialize_quality_metrics(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> QualityMetrics:
    """Compute and materialize quality metrics, dropping ``text`` and keeping all other columns.

    Pass the result to ``calibrate`` and ``evaluate_quality`` instead of the documents to avoid
    reading and compressing the corpus twice.
    """
    metrics = _with_metrics(documents, rules).withColumn(
        "row", F.col("row").dropFields("text")
    )
    return QualityMetrics(store(metrics), rules.chunk_bytes)


def calibrate(
    documents: DataFrame | QualityMetrics,
    rules: QualityRules = QualityRules(),
    z_threshold: float = 3.5,
) -> QualityRules:
    """Return ``rules`` with a compression ratio floor fitted to each stratum of the corpus.

    A *stratum* groups texts of similar length and bytes per character. Its floor is ``z_threshold``
    robust standard deviations below the median ratio of the texts that pass the rules; 3.5 is the
    usual outlier threshold (Iglewicz and Hoaglin, 1993). This catches text padded with separators
    or filler, which repeats no words but still compresses too well. Chunk floors are fitted
    separately in the same way.

    Exact duplicates and most near-duplicates count once. Each floor is the minimum over three
    strata, so a cluster of similar texts cannot dictate the threshold for its length. The three
    are the stratum and its two neighbours or, if that gives a higher floor, the nearest
    well-sampled strata of the same script, so that rare lengths are covered too. Null and empty
    texts and other columns are ignored. Small samples give low floors, and empty input gives none.
    """
    accepted = _apply_quality_rules(documents, rules).filter("kept")
    min_ratios = F.min(F.array_prepend("chunks", F.col("compression_ratio"))).alias(
        "ratios"
    )
    # Rounding bounds the histogram size per stratum, and there are at most a few hundred strata.
    histogram = (
        accepted.groupBy("stratum", "family")
        .agg(min_ratios)
        .select("stratum", F.posexplode("ratios"))
        .groupBy(
            "stratum",
            (F.col("pos") > 0).alias("is_chunk"),
            F.round("col", 3).alias("ratio"),
        )
        .count()
    )

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.col("count"))

    median_ratio = weighted_median(F.col("ratio")).over(
        Window.partitionBy("stratum", "is_chunk")
    )
    stats = (
        histogram.withColumn("median", median_ratio)
        .groupBy("stratum", "is_chunk", "median")
        .agg(weighted_median(F.abs(F.col("ratio") - F.col("median"))), F.sum("count"))
        .collect()
    )
    text_counts = {
        stratum: count for stratum, is_chunk, _, _, count in stats if not is_chunk
    }
    text_floors, chunk_floors = {}, {}
    for stratum, is_chunk, median, mad, _ in stats:
        margin = max(z_threshold * mad / _NORMAL_MAD, _MIN_MARGIN * median)
        raw_floors = chunk_floors if is_chunk else text_floors
        raw_floors[stratum] = (
            median - margin - _SMALL_SAMPLE_MARGIN / text_counts[stratum]
        )

    def interpolate_band_floor(stratum: int) -> float:
        lengths, lows, _ = zip(*rules.bands)
        log2_bytes = stratum % _STRATA_PER_SCRIPT / _STRATA_PER_DOUBLING
        return float(np.interp(log2_bytes, np.log2(lengths), lows))

    return replace(
        rules,
        floors=_smooth_floors(text_floors, text_counts, interpolate_band_floor),
        chunk_floors=_smooth_floors(chunk_floors, text_counts, lambda _: 1.0),
    )


def evaluate_quality(
    documents: DataFrame | QualityMetrics, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each row's full ``text``, without a shuffle.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in 8-grams that
    occur more than once). ``base_failed`` flags too few words or too many repeated words. Also
    adds ``compression_ratio``, ``n_chunks``, ``n_odd_chunks`` (chunks outside their band) and the
    rejection ``reason``.

    Null text is treated as empty: all counts are 0, the ratio is null and it is rejected as too
    short. Rows are evaluated independently, so duplicates get the same result. Ratio bounds are
    inclusive. Other columns are preserved unless they share a name with an output column, and
    empty input returns no rows.
    """
    results = _apply_quality_rules(documents, rules).drop("stratum", "family", "chunks")
    return unnest_columns(
        results, **{name: F.col(name) for name in results.columns if name != "row"}
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    return unnest_columns(_apply_quality_rules(documents, rules).filter("kept"))


def _smooth_floors(
    raw_floors: Mapping[int, float],
    texts: Mapping[int, int],
    trend: Callable[[int], float],
) -> dict[int, float]:
    """Smooth each stratum's floor using its neighbours or the nearest well-sampled donor strata.

    Longer texts compress better, so a donor's floor is scaled down by ``trend`` for them.
    """

    def scale_floor(donor: int, target: int) -> float:
        return raw_floors[donor] * (
            trend(target) / trend(donor) if trend(target) < trend(donor) else 1
        )

    floors = {}
    well_sampled = [
        s
        for s in sorted(raw_floors)
        if texts[s] >= _MIN_STRATUM_SAMPLES and trend(s) > 0
    ]
    for stratum in sorted(raw_floors):
        script = stratum // _STRATA_PER_SCRIPT
        same_script = [
            other for other in well_sampled if other // _STRATA_PER_SCRIPT == script
        ]
        donors = sorted(same_script, key=lambda other: abs(other - stratum))[
            :_NUM_DONOR_STRATA
        ]
        floors[stratum] = min(
            raw_floors.get(stratum + step, 0.0) for step in (-1, 0, 1)
        )
        if len(donors) == _NUM_DONOR_STRATA:
            floors[stratum] = max(
                floors[stratum], min(scale_floor(donor, stratum) for donor in donors)
            )
    return floors


def _lookup_stratum_floor(floors: Mapping[int, float], stratum: Column) -> Column:
    strata = F.lit(list(floors)).cast("array<long>")
    ratios = F.lit(list(floors.values())).cast("array<double>")
    return F.try_element_at(F.map_from_arrays(strata, ratios), stratum)


def _with_metrics(
    documents: DataFrame | QualityMetrics, rules: QualityRules
) -> DataFrame:
    """Return each ``row`` with the text metrics that the quality rules need."""
    if isinstance(documents, QualityMetrics):
        if documents.chunk_bytes != rules.chunk_bytes:
            raise ValueError(
                f"The measured chunks have {documents.chunk_bytes} bytes, not {rules.chunk_bytes}"
            )
        return documents.rows
    schema = ", ".join([*(f"{name} long" for name in _COUNT_COLUMNS), _METRICS_SCHEMA])
    metrics_udf = make_text_udf(
        partial(_compute_text_metrics, chunk_bytes=rules.chunk_bytes), schema
    )
    text = F.col("text")
    metrics = nest_columns(
        documents,
        measured=metrics_udf(text),
        n_bytes=F.octet_length(text),
        stratum=_stratum_id(text),
    )
    return metrics.select("row", "measured.*", "n_bytes", "stratum")


def _apply_quality_rules(
    documents: DataFrame | QualityMetrics, rules: QualityRules
) -> DataFrame:
    metrics = _with_metrics(documents, rules)
    stratum = F.col("stratum")
    low, high = rules.band(F.col("n_bytes"))
    chunk_low, chunk_high = rules.band(F.lit(rules.chunk_bytes))
    chunk_band = F.greatest(chunk_low, rules.chunk_floor(stratum)), chunk_high
    n_outlier_chunks = F.size(
        F.filter("chunks", lambda ratio: ~ratio.between(*chunk_band))
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(too_short, "too short")
        .when(too_many_repeats, "repeated words")
        .when(F.col("ratio") < F.greatest(low, rules.floor(stratum)), "repetitive")
        .when(F.col("ratio") > high, "incompressible")
        .when(
            100 * n_outlier_chunks > rules.max_odd_chunk_percent * F.size("chunks"),
            "odd chunks",
        )
    )
    return metrics.select(
        "row",
        *_COUNT_COLUMNS,
        (too_short | too_many_repeats).alias("base_failed"),
        reason.isNull().alias("kept"),
        F.col("ratio").alias("compression_ratio"),
        F.size("chunks").alias("n_chunks"),
        n_outlier_chunks.alias("n_odd_chunks"),
        reason.alias("reason"),
        stratum.alias("stratum"),
        "family",
        "chunks",
    )


def _stratum_id(text: Column) -> Column:
    n_bytes = F.octet_length(text)
    bytes_per_char = F.round(F.try_divide(n_bytes, F.length(text))).cast("long")
    return bytes_per_char * _STRATA_PER_SCRIPT + F.floor(
        F.log2(n_bytes) * _STRATA_PER_DOUBLING
    )


def _compute_text_metrics(texts: pa.Array, chunk_bytes: int):
    compressor = zstandard.ZstdCompressor(level=_ZSTD_LEVEL, write_content_size=False)

    def compute_ratio(data: bytes) -> float | None:
        return len(compressor.compress(data)) / len(data) if data else None

    def compute_chunk_ratios(text: bytes) -> list[float]:
        # The last chunk overlaps the previous one, so all chunks have the same length and band.
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
        )
        return [compute_ratio(text[start : start + chunk_bytes]) for start in starts]

    words = WordSpans(texts)
    starts, window_counts = words.window_starts(_REPEAT_WORDS)
    window_hashes = reduce_sliding_windows(words.fingerprints, _REPEAT_WORDS)[starts]
    text_idx = ragged.owners(window_counts)
    # The minimum window hash (MinHash) is the ``family`` key, which near-duplicates likely share.
    min_hashes = np.full(len(window_counts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, text_idx, window_hashes)
    return (
        words.per_text,
        [
            len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
            for text in words.texts
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in words.texts],
        [_count_duplicate_lines(text) for text in words.texts],
        _count_repeated_words(words, starts, window_hashes, text_idx),
        [compute_ratio(text) for text in words.texts],
        [compute_chunk_ratios(text) for text in words.texts],
        min_hashes,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: WordSpans,
    starts: np.ndarray,
    window_hashes: np.ndarray,
    text_idx: np.ndarray,
) -> np.ndarray:
    order = ragged.segment_argsort(window_hashes, text_idx)
    is_run_start = ragged.run_start_mask(window_hashes[order], text_idx)
    repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    covered = ragged.coverage_mask(
        repeat_starts, repeat_starts + _REPEAT_WORDS, len(words.starts)
    )
    return ragged.segment_sums(covered, words.per_text)
