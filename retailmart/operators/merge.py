"""Keyed upserts into a stored table that rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import lookup, prune_by_key_ranges
from retailmart.sources.tables import Partitions, Table, get_distinct_days
from retailmart.workspace import run_in_parallel, materialize


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, which makes the merge ambiguous."""


def upsert(
    table: Table,
    batch: DataFrame,
    keys: list[str],
    run_id: int | None = None,
    obsolete: DataFrame | None = None,
    known_unique: bool = False,
    within: Partitions | None = None,
) -> None:
    """Insert the batch into a partitioned table, replacing existing rows with the same keys.

    Key matching is null-safe. Existing rows whose keys appear in ``obsolete`` are deleted in the
    same step. A batch with duplicate keys is rejected; set ``known_unique`` to skip this check,
    for example when the batch was just grouped by its keys.

    A row may move to another partition, so the existing keys are scanned to find the partitions
    with rows to remove. Only those are rewritten; rows for other partitions are appended. The scan
    skips files by the first key, which should therefore be a date or an id that increases over
    time. Pass ``within`` to limit the scan to the partitions that may contain the keys.
    """
    if table.includes(run_id):
        return
    if not table.partitions():
        if not known_unique:
            require_unique(batch, keys)
        table.replace(batch, run_id)
        return

    batch = materialize(batch)
    affected_keys = batch.select(keys)
    if obsolete is not None:
        affected_keys = affected_keys.unionByName(obsolete.select(keys))
    candidates = prune_by_key_ranges(table.read(within), affected_keys, keys[0])
    matched = lookup(candidates, affected_keys, keys, "left_semi", match_nulls=True)
    checks = [] if known_unique else [lambda: require_unique(batch, keys)]
    partitions, *_ = run_in_parallel(
        table.spark, lambda: get_distinct_days(matched, table.partition_by), *checks
    )
    unchanged = lookup(
        table.read(partitions), affected_keys, keys, "left_anti", match_nulls=True
    )
    table.replace_partitions(partitions, unchanged.unionByName(batch), run_id)


def filter_superseding_rows(
    table: Table,
    batch: DataFrame,
    key: str,
    order_by: Sequence[str],
    prefer_min: bool = False,
    within: Partitions | None = None,
) -> DataFrame:
    """Keep a materialized batch's rows that are new or outrank the existing row on ``order_by``."""
    if not table.exists():
        return batch
    # As long as the batch's keys fit in a broadcast, the table is scanned but not shuffled.
    candidates = prune_by_key_ranges(table.read(within), batch, key)
    sort_key = F.struct(*order_by)
    existing_sort_key = F.col("_stored")
    matched = lookup(candidates, batch.select(key), key, "left_semi")
    keep_existing = (
        existing_sort_key <= sort_key if prefer_min else existing_sort_key >= sort_key
    )
    return lookup(
        batch,
        matched.select(key, sort_key.alias("_stored")),
        key,
        "left_anti",
        keep_existing,
    )


def add_counts(table: Table, counts: DataFrame, keys: list[str], run_id: int) -> None:
    """Add one run's counts to a small table of running totals, exactly once."""
    if table.exists():
        counts = sum_by_key(table.read().unionByName(counts), keys)
    table.replace(counts, run_id)


def sum_by_key(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    return counts.groupBy(keys).agg(*sums)


def require_unique(batch: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` if two rows have the same keys."""
    counts = batch.groupBy(keys).count()
    duplicate_key = (
        counts.filter(F.col("count") > 1).agg(F.min(F.struct(*keys))).first()[0]
    )
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"The batch holds {duplicate_key.asDict()} more than once"
        )
