"""Scheduled warehouse job: load new data, run data quality checks and log the results.

Each table tracks its last applied run and the run log is written last. Runs are therefore
idempotent: a failed run can be retried wherever it stopped, and rerunning a logged run is a no-op.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.functions.money import MONEY_TYPE, sum_amount_or_zero
from retailmart.functions.times import distinct_times, instant, add_seconds, to_micros
from retailmart.operators import checks
from retailmart.operators.joins import prune_by_key_ranges, union_all
from retailmart.plans.retail import models, quality
from retailmart.plans.retail.customer_history import CustomerHistory
from retailmart.plans.retail.order_fact import OrderFact
from retailmart.sources.tables import Table, empty_dataframe
from retailmart.workspace import run_in_parallel

_RUN_LOG_SCHEMA = (
    "loaded_at timestamp, freshness string, facts bigint, inserted bigint, changed bigint, "
    f"total_amount {MONEY_TYPE}, history_versions bigint, failed_checks int, orphan_facts bigint"
)


class Warehouse:
    """The order fact, customer dimension, customer history and run log tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._fact_root = f"{root}/fct_orders"
        self.fact = OrderFact(spark, self._fact_root)
        self.customers = Table(spark, f"{root}/dim_customers")
        self.history = CustomerHistory(spark, f"{root}/customer_history")
        self._log = Table(spark, f"{root}/run_log")

    def run(
        self,
        order_loads: DataFrame,
        order_items: DataFrame,
        extracts: DataFrame,
        at: datetime,
    ) -> None:
        """Load the order changes and customer extracts delivered up to ``at`` and log the run.

        Failed checks and a stale source are logged but do not fail the run.
        """
        if self._log.includes(to_micros(at)):
            return
        logged_facts, *_ = run_in_parallel(
            self.spark,
            self._facts_as_last_logged,
            lambda: self.fact.apply_load(order_loads, order_items, at),
            lambda: self._apply_extracts(extracts, at),
        )
        loaded_orders = order_loads.filter(F.col("loaded_at") <= instant(at))
        metric_dfs = [
            _check_freshness(loaded_orders, at),
            self._totals(),
            self._changes(logged_facts, at),
            self._history_size(),
            self._check_outcomes(),
        ]
        # Each single-row DataFrame supplies a different set of columns for the log row.
        metrics = union_all(metric_dfs, fill_missing=True)
        log_row = metrics.agg(
            *(F.max(name).alias(name) for name in metrics.columns)
        ).withColumns(
            {"loaded_at": instant(at), "fact_version": F.lit(self.fact.table.version)}
        )
        self._log.append(log_row, to_micros(at))

    def read_log(self) -> DataFrame:
        """Return one row per completed run, with warehouse metrics as of the end of that run."""
        schema = StructType.fromDDL(_RUN_LOG_SCHEMA)
        if not self._log.exists():
            return empty_dataframe(self.spark, schema)
        return self._log.read().select(schema.names)

    def _apply_extracts(self, extracts: DataFrame, at: datetime) -> None:
        extracted_at = F.col("extracted_at")
        pending = extracts.filter(extracted_at <= instant(at))
        # A failed run may have written an extract to only some of these tables.
        tables = self.history.versions, self.history.quarantine, self.customers
        last_runs = [table.last_run for table in tables]
        if None not in last_runs:
            pending = pending.filter(
                extracted_at > F.timestamp_micros(F.lit(min(last_runs)))
            )
        latest, run_id = extracts.limit(0), None
        for ts in distinct_times(pending, "extracted_at"):
            latest = extracts.filter(extracted_at == instant(ts))
            run_id = to_micros(ts)
            self.history.apply_extract(latest, ts)
        if run_id is not None or not self.customers.exists():
            self.customers.replace(
                models.build_customer_dimension(models.stage_customers(latest)), run_id
            )

    def _facts_as_last_logged(self) -> Table:
        """Return the last logged fact version, a baseline that is stable across retries."""
        version = 0
        if self._log.exists():
            version = self._log.read().agg(F.max("fact_version")).first()[0]
        return Table(self.spark, self._fact_root, version=version)

    def _totals(self) -> DataFrame:
        amount = sum_amount_or_zero("order_amount")
        return self.fact.read().agg(
            F.count("*").alias("facts"), amount.alias("total_amount")
        )

    def _changes(self, before: Table, at: datetime) -> DataFrame:
        """Count the fact rows inserted and changed by this run, relative to ``before``.

        A merge rewrites every directory it removes a row from, so directories shared by both
        versions contain no changes and can be skipped.
        """
        values = F.struct(*models.FACT_COLUMNS)
        current = self.fact.table
        merged = current.read_unshared(before).filter(F.col("merged_at") == instant(at))
        previous = merged.limit(0)
        if before.exists():
            previous = prune_by_key_ranges(
                before.read_unshared(current), merged, "order_id"
            )
        joined = merged.join(
            previous.select("order_id", values.alias("was")), "order_id", "left"
        )
        return joined.agg(
            F.count_if(F.col("was").isNull()).alias("inserted"),
            F.count_if(F.col("was") != values).alias("changed"),
        )

    def _history_size(self) -> DataFrame:
        versions = (
            self.history.read()
            if self.history.versions.exists()
            else self.spark.range(0)
        )
        return versions.agg(F.count("*").alias("history_versions"))

    def _check_outcomes(self) -> DataFrame:
        report = checks.build_check_report(
            quality.get_failing_rows(self.customers.read(), self.fact.read())
        )
        orphans = F.when(
            F.col("check_name") == "fct_orders_customer_exists", F.col("failures")
        )
        return report.agg(
            F.count_if(F.col("failures") > 0).cast("int").alias("failed_checks"),
            F.max(orphans).alias("orphan_facts"),
        )


def _check_freshness(loaded_orders: DataFrame, at: datetime) -> DataFrame:
    """Return the freshness status of the order source as of ``at``.

    An update older than the error threshold gets the same status as no update, so the scan skips
    older files.
    """
    # Ages are rounded down to whole seconds.
    cutoff = add_seconds(instant(at), -int(quality.ERROR_AFTER.total_seconds()) - 1)
    recent = loaded_orders.filter(F.col("updated_at") > cutoff)
    return quality.check_order_freshness(recent, at).select(
        F.col("status").alias("freshness")
    )
