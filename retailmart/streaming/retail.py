"""Streaming jobs that maintain the order fact table and the customer history."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import utc_midnight
from retailmart.operators.joins import lookup, prune_by_key_ranges
from retailmart.operators.merge import filter_superseding_rows
from retailmart.plans.retail.customer_history import (
    CustomerHistory,
    with_end_date_partition,
    with_extract_date_partition,
)
from retailmart.plans.retail.models import FACT_COLUMNS, compute_order_totals
from retailmart.plans.retail.order_fact import (
    CHANGE_ORDER,
    OrderFact,
    get_latest_order_states,
)
from retailmart.sources.raw import read_raw
from retailmart.sources.tables import Table
from retailmart.streaming.job import StreamJob
from retailmart.workspace import run_in_parallel, materialize


class OrderUpsertStream(StreamJob):
    """Upsert the latest state of each order, handling late and out-of-order changes."""

    source_table = "order_loads"

    def __init__(self, spark: SparkSession, root: str, order_items: DataFrame) -> None:
        super().__init__(spark, root)
        self.order_items = order_items

    @classmethod
    def for_raw_tables(cls, spark: SparkSession, raw_dir: str, root: str) -> Self:
        return cls(spark, root, read_raw(spark, raw_dir, "raw_order_items"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        fact = self._fact()
        latest_df = materialize(get_latest_order_states(batch_df.drop("loaded_at")))
        updates_df = materialize(
            filter_superseding_rows(fact.table, latest_df, "order_id", CHANGE_ORDER)
        )
        items_df = lookup(
            prune_by_key_ranges(self.order_items, updates_df, "order_id"),
            updates_df,
            "order_id",
            "left_semi",
        )
        facts_df = updates_df.join(compute_order_totals(items_df), "order_id")
        fact.merge(
            facts_df.select(*FACT_COLUMNS, *CHANGE_ORDER), batch_id, known_unique=True
        )

    def read(self) -> DataFrame:
        return self._fact().read().drop("change_id")

    def _fact(self) -> OrderFact:
        return OrderFact(self.spark, f"{self.root}/fct_orders")


class CustomerHistoryStream(StreamJob):
    """Maintain the SCD Type 2 customer history as if full extracts were applied chronologically.

    A batch may contain a partial extract, or late rows that reveal a duplicate ID in an older one.
    All extract rows are therefore retained and replayed from the batch's earliest extract date,
    seeded with the versions open at that time. Usually only the latest extract is replayed.
    """

    source_table = "customer_extracts"

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        extracts = Table(self.spark, f"{self.root}/extracts", "extracted_on")
        history = CustomerHistory(self.spark, self.root)
        extracts.append(with_extract_date_partition(batch_df), batch_id)

        first_day = (
            with_extract_date_partition(batch_df)
            .agg(F.unix_date(F.min("extracted_on")))
            .first()[0]
        )

        def get_affected_partitions(table: Table) -> set:
            return {
                day
                for day in table.partitions()
                if first_day is not None and day >= first_day
            }

        extracts_df = extracts.read(get_affected_partitions(extracts)).drop(
            "extracted_on"
        )
        replay_df = extracts_df
        if history.versions.exists():
            # Replaying an open version as a row of its original extract reproduces it unchanged.
            open_versions_df = history.versions.read(
                get_affected_partitions(history.versions)
            ).filter(
                F.col("valid_from")
                < utc_midnight(F.date_from_unix_date(F.lit(first_day)))
            )
            seed_df = open_versions_df.withColumnRenamed(
                "valid_from", "extracted_at"
            ).select(extracts_df.columns)
            replay_df = extracts_df.unionByName(seed_df)

        def overwrite_partitions(table: Table, df: DataFrame) -> None:
            table.replace_partitions(get_affected_partitions(table), df, batch_id)

        run_in_parallel(
            self.spark,
            lambda: overwrite_partitions(
                history.versions,
                with_end_date_partition(history.rules.replay(replay_df)),
            ),
            lambda: overwrite_partitions(
                history.quarantine,
                with_extract_date_partition(history.rules.set_aside(extracts_df)),
            ),
        )

    def read(self) -> DataFrame:
        return CustomerHistory(self.spark, self.root).read()

    def read_quarantine(self) -> DataFrame:
        """Return the rows whose customer ID is null or duplicated within their extract."""
        return CustomerHistory(self.spark, self.root).read_quarantine()
