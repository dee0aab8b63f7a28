"""SCD Type 2 history of customer locations and email addresses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from retailmart.functions.times import (
    instant,
    to_micros,
    utc_date,
    utc_day,
    utc_midnight,
)
from retailmart.operators.history import Scd2Rules, get_current_versions, is_valid_at
from retailmart.operators.joins import lookup
from retailmart.sources.tables import Table
from retailmart.workspace import run_in_parallel

# A customer gets a new version when the raw value of a tracked column changes.
CUSTOMER_RULES = Scd2Rules(key="customer_id", tracked=("email", "city", "state"))


class CustomerHistory:
    """The SCD2 history table and the quarantine table for rejected rows, stored under ``root``.

    Versions are partitioned by end date. Each run rewrites the open versions and appends those it
    closes, so its cost does not grow with the length of the history.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: Scd2Rules = CUSTOMER_RULES
    ):
        self.rules = rules
        self.versions = Table(spark, f"{root}/history", "ends_on", rebalance=False)
        self.quarantine = Table(
            spark, f"{root}/quarantine", "extracted_on", rebalance=False
        )

    def read(self) -> DataFrame:
        """Read all customer versions."""
        return self.versions.read().drop("ends_on")

    def read_quarantine(self) -> DataFrame:
        """Read all quarantined rows."""
        return self.quarantine.read().drop("extracted_on")

    def apply_extract(self, extract: DataFrame, extracted_at: datetime) -> None:
        """Merge a full extract. This is a no-op unless it is newer than the last one applied."""
        batch_id = to_micros(extracted_at)
        if self.versions.includes(batch_id) and self.quarantine.includes(batch_id):
            return
        batch = extract.withColumn("extracted_at", instant(extracted_at))
        open_partitions = {utc_date(self.rules.open_end)}
        if self.versions.exists():
            versions = self.rules.advance(
                self.versions.read(open_partitions), batch, extracted_at
            )
        else:
            versions = self.rules.replay(batch)
        run_in_parallel(
            extract.sparkSession,
            lambda: self.versions.replace_partitions(
                open_partitions, with_end_date_partition(versions), batch_id
            ),
            lambda: self.quarantine.append(
                with_extract_date_partition(self.rules.set_aside(batch)), batch_id
            ),
        )

    def backfill(self, extracts: DataFrame) -> None:
        """Initialize the history from many extracts in one pass. Newer ones can be merged later."""
        batch_id = extracts.agg(F.unix_micros(F.max("extracted_at"))).first()[0]
        run_in_parallel(
            extracts.sparkSession,
            lambda: self.versions.replace(
                with_end_date_partition(self.rules.replay(extracts)), batch_id
            ),
            lambda: self.quarantine.replace(
                with_extract_date_partition(self.rules.set_aside(extracts)), batch_id
            ),
        )


def with_end_date_partition(versions: DataFrame) -> DataFrame:
    """Add the ``ends_on`` partition column, the UTC date of ``valid_to``."""
    return versions.withColumn("ends_on", utc_day("valid_to"))


def with_extract_date_partition(df: DataFrame) -> DataFrame:
    """Add the ``extracted_on`` partition column, the UTC date of ``extracted_at``."""
    return df.withColumn("extracted_on", utc_day("extracted_at"))


def with_version_number(history: DataFrame) -> DataFrame:
    """Add a ``version`` column that numbers each customer's versions starting at 1."""
    return history.withColumn("version", F.row_number().over(_version_window()))


def current_versions(history: DataFrame) -> DataFrame:
    """Return each customer's current version, with the total version count in ``versions``."""
    open_versions = get_current_versions(with_version_number(history)).drop(
        "valid_to", "end_reason"
    )
    return open_versions.withColumn("versions", F.col("version").cast("bigint")).drop(
        "version"
    )


def count_state_moves(history: DataFrame) -> DataFrame:
    """Count moves between states, using consecutive versions with different non-null states."""
    return (
        history.withColumn("from_state", F.lag("state").over(_version_window()))
        .filter(F.col("from_state") != F.col("state"))
        .groupBy("from_state", F.col("state").alias("to_state"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.max("valid_from").alias("last_moved_at"),
        )
    )


def with_location_at_order_date(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the customer's city and state as of 00:00 UTC on the order date (point-in-time join)."""
    versions = history.select("customer_id", "valid_from", "valid_to", "city", "state")
    joined = lookup(
        facts, versions, "customer_id", "left", is_valid_at(utc_midnight("order_date"))
    )
    return joined.drop("valid_to").withColumnRenamed("valid_from", "version_from")


def _version_window() -> WindowSpec:
    """Return a chronological window over each customer's versions (at most one per extract)."""
    return Window.partitionBy("customer_id").orderBy("valid_from")
