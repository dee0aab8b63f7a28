"""The order fact table: full builds, incremental merges and a drift audit.

An incremental run processes only orders dated on or after the *watermark*, the latest order date in
the table. This is cheap, but misses late-arriving orders and updates to older ones. A lookback
window of a few days catches most of them, and a full refresh catches all.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import instant, to_micros
from retailmart.operators.joins import filter_not_null, lookup
from retailmart.operators.merge import upsert
from retailmart.operators.ranking import max_row_per_key
from retailmart.plans.retail.models import (
    FACT_COLUMNS,
    order_facts,
    compute_order_totals,
    with_order_date,
)
from retailmart.sources.tables import Table
from retailmart.workspace import materialize, scratch_scope

# Watermark used when the table has no dated orders.
INITIAL_WATERMARK = date(1900, 1, 1)

# Sort key for an order's changes; the greatest value is the latest change.
CHANGE_ORDER = ("updated_at", "change_id")

# Order ids are considered sparse when their range exceeds their count by this factor.
_SCATTER_THRESHOLD = 50


class OrderFact:
    """The fact table at ``root``, partitioned by month so merges avoid rewriting old months."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, "order_month")

    def read(self) -> DataFrame:
        """Read the fact table without its partition column."""
        return self.table.read().drop("order_month")

    def rebuild(self, facts: DataFrame, run_id: int | None = None) -> None:
        """Overwrite the table. Loads after ``run_id`` can then be applied or reapplied."""
        self.table.restart(_with_order_month(facts), run_id)

    def merge(
        self, facts: DataFrame, run_id: int | None = None, known_unique: bool = False
    ) -> None:
        """Upsert by ``order_id``. A batch with duplicate order ids is rejected."""
        upsert(
            self.table,
            _with_order_month(facts),
            ["order_id"],
            run_id,
            known_unique=known_unique,
        )

    def mark(self, lookback_days: int = 0) -> date:
        """Return the next incremental run's start date: the watermark minus ``lookback_days``."""
        watermark = INITIAL_WATERMARK
        if months := self.table.partitions() - {None}:
            watermark = (
                self.table.read({max(months)}).agg(F.max("order_date")).first()[0]
            )
        return date.fromordinal(max(watermark.toordinal() - lookback_days, 1))

    def update(
        self,
        raw_orders: DataFrame,
        order_items: DataFrame,
        lookback_days: int = 0,
        full_refresh: bool = False,
    ) -> None:
        """Load the current source: in full on the first run, then from the watermark onward."""
        if full_refresh or not self.table.exists():
            self.rebuild(order_facts(raw_orders, order_items))
        else:
            with scratch_scope(self.table.spark):
                watermark = self.mark(lookback_days)
                self.merge(
                    _build_facts_since_watermark(
                        order_facts, raw_orders, order_items, watermark
                    )
                )

    def apply_load(
        self,
        order_loads: DataFrame,
        order_items: DataFrame,
        loaded_at: datetime,
        lookback_days: int = 0,
        full_refresh: bool = False,
    ) -> None:
        """Update the table from the order changes loaded up to ``loaded_at``.

        Written rows have ``merged_at`` set to that timestamp. A load that has already been applied
        is skipped unless ``full_refresh`` is set.
        """
        changes = order_loads.filter(F.col("loaded_at") <= instant(loaded_at))
        columns = [*FACT_COLUMNS, instant(loaded_at).alias("merged_at")]
        run_id = to_micros(loaded_at)
        if full_refresh or not self.table.exists():
            self.rebuild(latest_facts(changes, order_items).select(columns), run_id)
        elif not self.table.includes(run_id):
            with scratch_scope(self.table.spark):
                batch = _build_facts_since_watermark(
                    latest_facts, changes, order_items, self.mark(lookback_days)
                )
                self.merge(batch.select(columns), run_id, known_unique=True)


def get_latest_order_states(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, with ``order_date`` parsed as a date."""
    latest = max_row_per_key(
        filter_not_null(changes, "order_id"), "order_id", CHANGE_ORDER
    )
    return with_order_date(latest)


def latest_facts(changes: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the latest state and total amount of each order that has line items."""
    return get_latest_order_states(changes.drop("loaded_at")).join(
        compute_order_totals(order_items), "order_id"
    )


def audit_drift(stored_facts: DataFrame, fresh_facts: DataFrame) -> DataFrame:
    """Return orders in ``fresh_facts`` that are ``missing`` or ``stale`` in ``stored_facts``."""
    state = F.struct("customer_id", "order_date", "status")
    return (
        fresh_facts.select("order_id", state.alias("fresh"), "order_amount")
        .join(
            stored_facts.select("order_id", state.alias("stored")), "order_id", "left"
        )
        .filter(~F.col("fresh").eqNullSafe(F.col("stored")))
        .select(
            "order_id",
            F.when(F.col("stored").isNull(), "missing")
            .otherwise("stale")
            .alias("problem"),
            F.col("stored.order_date").alias("stored_date"),
            F.col("fresh.order_date").alias("fresh_date"),
            F.col("stored.status").alias("stored_status"),
            F.col("fresh.status").alias("fresh_status"),
            "order_amount",
        )
    )


def _build_facts_since_watermark(
    build_facts: Callable[[DataFrame, DataFrame], DataFrame],
    orders: DataFrame,
    order_items: DataFrame,
    watermark: date,
) -> DataFrame:
    """Build facts from raw orders and line items for orders dated on or after the watermark.

    Source rows cannot be filtered by date, because a later change may correct it. However, every
    qualifying order has at least one row with a qualifying date. When ids increase over time,
    filtering on those orders' id range lets both scans skip most files. Sparse ids use a semi-join.
    """
    is_recent = F.col("order_date") >= watermark
    candidate_orders = with_order_date(
        orders.filter(F.col("order_date") >= watermark.isoformat())
    )
    order_ids = filter_not_null(candidate_orders.filter(is_recent), "order_id").select(
        "order_id"
    )
    min_id, max_id, id_count = order_ids.agg(
        F.min("order_id"), F.max("order_id"), F.count("*")
    ).first()
    in_range = F.col("order_id").between(min_id, max_id)
    sources = [orders.filter(in_range), order_items.filter(in_range)]
    if id_count and max_id - min_id > _SCATTER_THRESHOLD * id_count:
        distinct_ids = materialize(order_ids.distinct())
        sources = [lookup(df, distinct_ids, "order_id", "left_semi") for df in sources]
    return build_facts(*sources).filter(is_recent)


def _with_order_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("order_month", F.trunc("order_date", "month"))
