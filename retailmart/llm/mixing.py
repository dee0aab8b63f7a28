"""Upsample or downsample documents so that each source reaches its target share of a corpus."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.frames import unnest_columns, nest_columns, store
from retailmart.operators.joins import lookup

# Counts more than this width * (standard deviation + 1) from the mean have a probability below
# the resolution of a 53-bit uniform value.
_POISSON_TAIL_WIDTH = 10
_COPIES_PER_ARRAY = 4096


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``epochs`` times the corpus, with shares proportional to ``weights``.

    Sources missing from ``weights`` are excluded, and weights for absent sources are ignored. By
    default each source has weight ``size ** (1 / temperature)``, which upsamples small sources.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.temperature <= 0
            or min([self.epochs, *(self.weights or {}).values()]) < 0
        ):
            raise ValueError(
                "The temperature must be positive, epochs and weights not negative"
            )

    def weight(self) -> Column:
        """Return the sampling weight expression for rows with ``source`` and ``size`` columns."""
        if self.weights is None:
            return F.pow("size", 1 / self.temperature)
        source = F.col("source")
        cases = (
            F.when(source.eqNullSafe(name), float(w))
            for name, w in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


def mix_sources(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample a shuffled mixture of documents (``doc_id``, ``text``, ``source``).

    Each document's copy count is Poisson-distributed, with its source's rate from
    ``compute_sampling_rates`` as the mean. Counts use inverse transform sampling on a document
    hash, so reruns and task retries produce the same mixture regardless of partitioning.

    Returns one row per copy, with the source's ``target_share`` and ``rate`` and a zero-based
    ``copy`` index, sorted by a pseudo-random ``shuffle_key``. Null ids and null, empty or long
    texts are sampled normally. Duplicate rows each get the same number of copies. Other columns
    are preserved unless an output column has the same name. Empty input returns no rows.
    """
    added_columns = ("target_share", "rate", "copy", "shuffle_key")
    return unnest_columns(
        _sample_documents(documents, mixture),
        **{name: F.col(name) for name in added_columns}
    )


def get_mixed_documents(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows of ``mix_sources`` in the same order, with only the input columns."""
    return unnest_columns(_sample_documents(documents, mixture))


def compute_sampling_rates(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    Size is the character count plus one end-of-document marker per document. Null texts count as
    empty, and a null source is treated as its own source.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1)
    sources = store(documents.groupBy("source").agg(size.alias("size")))
    total_size, total_weight = sources.agg(
        F.sum("size"), F.sum(mixture.weight())
    ).first()
    share = mixture.weight() / (total_weight or 1.0)
    rate = share * mixture.epochs * (total_size or 0) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _sample_documents(documents: DataFrame, mixture: MixtureConfig) -> DataFrame:
    cdf_tables = store(
        _build_poisson_cdf_tables(
            compute_sampling_rates(documents, mixture).filter(F.col("rate") > 0)
        )
    )
    doc_hash = F.xxhash64(F.lit(mixture.seed), "doc_id", "source", "text")
    nested_docs = nest_columns(documents, source=F.col("source"), draw=doc_hash)
    uniform = F.shiftrightunsigned("draw", 11) / float(2**53)
    num_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform)
    )

    # Explode in two steps to keep arrays small, even when a tiny source is heavily upsampled.
    chunk_starts = F.when(
        F.col("last") >= 0, F.sequence(F.lit(0), "last", F.lit(_COPIES_PER_ARRAY))
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_ARRAY - 1, "last")
    )
    return (
        lookup(nested_docs, cdf_tables, "source", match_nulls=True)
        .withColumn("last", num_copies - 1)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("copy", F.explode(copy_indices))
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
        .orderBy("shuffle_key")
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF (``cumulative``) per source, starting at the count ``least``.

    Probabilities are computed from the ratios of consecutive terms and then normalized, because
    the usual starting term ``exp(-rate)`` underflows for rates of several hundred.
    """
    rate, count = F.col("rate"), F.col("count")
    tail_width = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_ratio = F.when(count > F.col("least"), F.log(rate / count)).otherwise(0.0)
    return (
        rates.withColumn("least", F.greatest(F.floor(rate - tail_width), F.lit(0)))
        .withColumn("count", F.explode(F.sequence("least", F.ceil(rate + tail_width))))
        .withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "chance",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "target_share", "rate", "least")
        .agg(F.sort_array(F.collect_list("chance")).alias("cumulative"))
    )
