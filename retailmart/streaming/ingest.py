"""Streaming event ingestion: raw log line routing and event deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.times import utc_day
from retailmart.operators.joins import filter_not_null, lookup, prune_by_key_ranges
from retailmart.operators.merge import sum_by_key, filter_superseding_rows, upsert
from retailmart.operators.ranking import min_row_per_key
from retailmart.plans.events.landing import (
    parse_for_routing,
    select_rejected_lines,
    select_typed_events,
)
from retailmart.sources.event_logs import (
    ACCEPTED,
    BAD_TIME,
    BLANK,
    DELIVERY_ORDER,
    MALFORMED,
    MISSING_TIME,
)
from retailmart.sources.tables import Table, get_distinct_days
from retailmart.streaming.job import StreamJob
from retailmart.workspace import run_in_parallel, materialize

# Number of key ranges used to prune the ID index when looking up a batch's event IDs.
_ID_RANGES = 64


class LogIngestStream(StreamJob):
    """Route (``file_name``, ``line``) rows to events or quarantine and count outcomes per file."""

    source_table = "event_lines"

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_for_routing(batch_df)
        outcome = F.col("outcome")
        file_stats_df = parsed_df.groupBy("file_name").agg(
            F.count("*").alias("lines"),
            F.count_if(outcome == BLANK).alias("blank"),
            F.count_if(outcome == MALFORMED).alias("malformed"),
            F.count_if(outcome.isin(MISSING_TIME, BAD_TIME)).alias("untimed"),
            F.count_if(outcome == ACCEPTED).alias("accepted"),
        )
        run_in_parallel(
            self.spark,
            lambda: self._events().append(
                select_typed_events(parsed_df, ACCEPTED), batch_id
            ),
            lambda: self._quarantine().append(
                select_rejected_lines(parsed_df), batch_id
            ),
            lambda: self._tallies().append(file_stats_df, batch_id),
        )

    def read(self) -> DataFrame:
        return sum_by_key(self._tallies().read(), ["file_name"])

    def read_events(self) -> DataFrame:
        """Return the accepted events."""
        return self._events().read()

    def read_quarantine(self) -> DataFrame:
        """Return the lines that are malformed or have a missing or invalid timestamp."""
        return self._quarantine().read()

    def _tallies(self) -> Table:
        return Table(self.spark, f"{self.root}/tallies")

    def _events(self) -> Table:
        return Table(self.spark, f"{self.root}/events", "event_date")

    def _quarantine(self) -> Table:
        return Table(self.spark, f"{self.root}/quarantine")


class EventDedupStream(StreamJob):
    """Deduplicate events by ID, keeping the earliest delivery regardless of processing order.

    ``dropDuplicates`` would keep the first row processed and hold every ID in state indefinitely,
    so this job uses the target table as its state. New events are appended; a partition is
    rewritten only when an earlier delivery of one of its events arrives.

    The partition cannot be derived from an event ID, so an index table sorted by ID stores the
    mapping. Each batch queries the index once and reads only the partitions with matching IDs.
    """

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self._events()
        id_index = Table(self.spark, f"{self.root}/ids", sorted_by="event_id")
        deduped_df = min_row_per_key(
            filter_not_null(batch_df, "event_id"), "event_id", DELIVERY_ORDER
        )
        deduped_df = materialize(
            deduped_df.withColumn("landed_on", utc_day("landed_at"))
        )
        if events.exists() and not id_index.exists():
            id_index.replace(events.read().select("event_id", "landed_on"))
        days = set()
        if id_index.exists():
            candidates_df = prune_by_key_ranges(
                id_index.read(), deduped_df, "event_id", _ID_RANGES
            )
            matched_df = lookup(
                candidates_df, deduped_df.select("event_id"), "event_id", "left_semi"
            )
            days = get_distinct_days(matched_df, "landed_on")
        # Write the index first: an orphaned ID is harmless, but an unindexed event breaks dedup.
        id_index.append(deduped_df.select("event_id", "landed_on"), batch_id)

        updates_df = filter_superseding_rows(
            events, deduped_df, "event_id", DELIVERY_ORDER, True, within=days
        )
        run_in_parallel(
            self.spark,
            lambda: upsert(
                events,
                updates_df,
                ["event_id"],
                batch_id,
                known_unique=True,
                within=days,
            ),
            lambda: self._without_id().append(
                batch_df.filter(F.col("event_id").isNull()), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self._events().read().drop("landed_on")

    def read_without_id(self) -> DataFrame:
        """Return the rows with a null event ID."""
        return self._without_id().read()

    def _events(self) -> Table:
        return Table(self.spark, f"{self.root}/events", "landed_on")

    def _without_id(self) -> Table:
        return Table(self.spark, f"{self.root}/without_id")
