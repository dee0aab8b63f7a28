"""Slowly changing dimension (SCD) type 2 histories built from full extracts of a source table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from retailmart.functions.times import instant, utc
from retailmart.operators.joins import filter_not_null, lookup
from retailmart.workspace import materialize

# Sentinel ``valid_to`` for versions that are still open.
OPEN_VALID_TO = utc("9999-12-31 00:00:00")

VALIDITY_COLUMNS = ("valid_from", "valid_to", "end_reason")


@dataclass(frozen=True)
class Scd2Rules:
    """Rules for turning source rows into SCD type 2 versions.

    A version opens when a key is new or a ``tracked`` column changes (compared null-safely), and
    its values are never updated afterwards. Rows whose key is null or duplicated within their
    extract are rejected and leave the key's history unchanged. A key missing from an extract stays
    open unless ``close_missing`` is set.

    Extracts have the source's columns and ``extracted_at``. Versions have the source's columns,
    ``valid_from``, ``valid_to`` and an ``end_reason``: changed, deleted, or null while open.
    """

    key: str
    tracked: tuple[str, ...]
    close_missing: bool = False
    open_end: datetime = OPEN_VALID_TO

    def set_aside(self, extracts: DataFrame) -> DataFrame:
        """Return the rejected rows, whose key is null or duplicated within their extract."""
        keys = [self.key, "extracted_at"]
        counts = extracts.groupBy(keys).count()
        invalid_keys = counts.filter((F.col("count") > 1) | F.col(self.key).isNull())
        return lookup(extracts, invalid_keys, keys, "left_semi", match_nulls=True)

    def advance(
        self, open_versions: DataFrame, extract: DataFrame, extracted_at: datetime
    ) -> DataFrame:
        """Apply one extract to the open versions and return the unchanged, closed and new ones."""
        values = self._values(extract)
        current = open_versions.select(self.key, values.alias("held"), "valid_from")
        joined = current.join(self._sightings(extract, self.key), self.key, "full")

        is_open = F.col("held").isNotNull()
        is_accepted = F.col("values").isNotNull()
        is_changed = is_open & is_accepted & self._differ("held", "values")
        is_deleted = F.col("copies").isNull() & F.lit(self.close_missing)
        end_reason = F.when(is_changed, "changed").when(is_deleted, "deleted")
        version_structs = F.array(
            F.when(is_open, _version_struct("held", F.col("valid_from"), end_reason)),
            F.when(
                is_changed | (is_accepted & ~is_open),
                _version_struct("values", instant(extracted_at), F.lit(None)),
            ),
        )
        versions = filter_not_null(
            joined.select(self.key, F.inline(version_structs)), "valid_from"
        )
        return self._finish(versions, instant(extracted_at))

    def replay(self, extracts: DataFrame) -> DataFrame:
        """Build the full history in a single pass, equivalent to applying the extracts in order.

        Windows process one row per key and extract, regardless of how many duplicates a key has.
        """
        key_window = Window.partitionBy(self.key).orderBy("extracted_at")
        snapshots = self._with_spells(
            self._sightings(extracts, self.key, "extracted_at"), key_window
        )
        presence_window = Window.partitionBy(self.key, "vanished_at").orderBy(
            "extracted_at"
        )
        with_previous = filter_not_null(snapshots, "values").withColumn(
            "held", F.lag("values").over(presence_window)
        )
        version_starts = with_previous.filter(
            F.col("held").isNull() | self._differ("held", "values")
        )
        versions = version_starts.withColumn(
            "changed_at", F.lead("extracted_at").over(presence_window)
        ).withColumns(
            {
                "valid_from": F.col("extracted_at"),
                "end_reason": F.when(F.col("changed_at").isNotNull(), "changed").when(
                    F.col("vanished_at").isNotNull(), "deleted"
                ),
            }
        )
        return self._finish(versions, F.coalesce("changed_at", "vanished_at"))

    def run_log(self, extracts: DataFrame) -> DataFrame:
        """Count rows read and rejected, and keys added, changed, unchanged or missing, per extract."""
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy("extracted_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_known = F.col("held").isNotNull()
        is_accepted = F.col("values").isNotNull()
        is_changed = self._differ("held", "values")
        runs = (
            self._sightings(extracts, self.key, "extracted_at")
            .withColumn(
                "held", F.last("values", ignorenulls=True).over(preceding_window)
            )
            .groupBy("extracted_at")
            .agg(
                F.sum("copies").alias("rows_read"),
                (F.sum("copies") - F.count_if(is_accepted)).alias("set_aside"),
                F.count_if(is_accepted & ~is_known).alias("added"),
                F.count_if(is_accepted & is_known & is_changed).alias("changed"),
                F.count_if(is_accepted & is_known & ~is_changed).alias("unchanged"),
                F.count_if(is_known).alias("present"),
            )
        )
        # An unpartitioned window is safe here: there is only one row per extract.
        known_key_count = F.sum("added").over(Window.orderBy("extracted_at")) - F.col(
            "added"
        )
        return runs.withColumn("missing", known_key_count - F.col("present")).drop(
            "present"
        )

    def _values(self, extracts: DataFrame) -> Column:
        return F.struct(
            *(c for c in extracts.columns if c not in (self.key, "extracted_at"))
        )

    def _sightings(self, extracts: DataFrame, *keys: str) -> DataFrame:
        """Return each group's row count as ``copies`` and its ``values`` (null if rejected)."""
        is_valid = (F.count("*") == 1) & F.col(self.key).isNotNull()
        values = F.when(is_valid, F.first(self._values(extracts)))
        return extracts.groupBy(*keys).agg(
            F.count("*").alias("copies"), values.alias("values")
        )

    def _with_spells(self, snapshots: DataFrame, key_window: WindowSpec) -> DataFrame:
        """Add ``vanished_at``, the next extract without the key (null unless ``close_missing``)."""
        if not self.close_missing:
            return snapshots.withColumn("vanished_at", F.lit(None).cast("timestamp"))
        # An unpartitioned window is safe here: there is only one row per extract.
        next_run = F.lead("extracted_at").over(Window.orderBy("extracted_at"))
        runs = (
            snapshots.select("extracted_at").distinct().withColumn("next_run", next_run)
        )
        missing_in_next_run = (
            ~F.lead("extracted_at").over(key_window).eqNullSafe(F.col("next_run"))
        )
        reverse_window = Window.partitionBy(self.key).orderBy(F.desc("extracted_at"))
        return (
            lookup(snapshots, materialize(runs), "extracted_at")
            .withColumn("absent_at", F.when(missing_in_next_run, F.col("next_run")))
            .withColumn("vanished_at", F.min("absent_at").over(reverse_window))
        )

    def _differ(self, left: str, right: str) -> Column:
        def select_tracked(struct_col: str) -> Column:
            return F.struct(
                *(F.col(struct_col)[name].alias(name) for name in self.tracked)
            )

        return select_tracked(left) != select_tracked(right)

    def _finish(self, versions: DataFrame, closed_at: Column) -> DataFrame:
        valid_to = F.when(
            F.col("end_reason").isNull(), instant(self.open_end)
        ).otherwise(closed_at)
        return versions.withColumn("valid_to", valid_to).select(
            self.key, "values.*", *VALIDITY_COLUMNS
        )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the versions that are still open."""
    return history.filter(F.col("end_reason").isNull())


def is_valid_at(timestamp: Column) -> Column:
    """Check whether ``timestamp`` is in the half-open interval [``valid_from``, ``valid_to``)."""
    return (F.col("valid_from") <= timestamp) & (timestamp < F.col("valid_to"))


def get_versions_as_of(history: DataFrame, *timestamps: datetime) -> DataFrame:
    """Return the versions valid at each timestamp, with that timestamp in an ``as_of`` column."""
    exploded = history.select(
        F.explode(F.array(*map(instant, timestamps))).alias("as_of"), "*"
    )
    return exploded.filter(is_valid_at(F.col("as_of")))


def _version_struct(values_col: str, valid_from: Column, end_reason: Column) -> Column:
    return F.struct(
        F.col(values_col).alias("values"),
        valid_from.alias("valid_from"),
        end_reason.cast("string").alias("end_reason"),
    )
