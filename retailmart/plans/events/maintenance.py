"""Raw event archive, with compaction of the small files left by incremental deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.times import utc_day
from retailmart.operators.joins import lookup
from retailmart.sources.event_logs import with_event_time
from retailmart.sources.tables import Table
from retailmart.workspace import materialize


class EventArchive:
    """Table at ``root`` of all delivered rows, including duplicates, partitioned by event date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, "event_date")

    def deliver(self, raw_events: DataFrame) -> None:
        """Append raw events, writing separate files for each delivery (one UTC arrival date)."""
        self.table.append_apart(
            with_event_time(raw_events), F.unix_date(utc_day("landed_at"))
        )

    def compact(self, remove_superseded: bool = False) -> DataFrame:
        """Compact each partition and report its event counts and its file counts before and after.

        ``remove_superseded`` also deletes the superseded files written by this instance.
        """
        files_before = materialize(self._files("files_before"))
        self.table.compact()
        if remove_superseded:
            self.table.remove_own_superseded()
        report = (
            self.table.read()
            .groupBy("event_date")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct("event_id").alias("distinct_ids"),
                F.count_distinct(utc_day("landed_at")).alias("deliveries"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )
        for file_counts in (files_before, self._files("files_after")):
            report = lookup(report, file_counts, "event_date", match_nulls=True)
        return report

    def _files(self, count_col: str) -> DataFrame:
        counts = self.table.file_counts()
        return counts.select(F.date_from_unix_date("day"), "files").toDF(
            "event_date", count_col
        )
