"""Streaming jobs that aggregate raw events into daily counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.times import DAY, add_seconds, utc_midnight
from retailmart.operators.joins import filter_not_null
from retailmart.operators.merge import add_counts, upsert
from retailmart.plans.events.metrics import METRIC_KEYS, daily_metrics
from retailmart.sources.event_logs import with_event_time
from retailmart.sources.tables import Table
from retailmart.streaming.job import StreamJob
from retailmart.workspace import run_in_parallel, materialize

# Grace period between the end of a day and its cutoff for on-time events.
GRACE_SECONDS = DAY


class DailyMetricsStream(StreamJob):
    """Maintain the daily metrics, including late-arriving events.

    The state store holds one count and one small sketch per date and event type, and each batch
    upserts only the groups it changed.
    """

    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return daily_metrics(with_event_time(stream_df))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even an already committed batch: Spark only commits state if it is consumed.
        updates_df = materialize(batch_df).withColumn(
            "event_month", F.trunc("event_date", "month")
        )
        upsert(self._metrics(), updates_df, METRIC_KEYS, batch_id, known_unique=True)

    def read(self) -> DataFrame:
        return self._metrics().read().drop("event_month")

    def _metrics(self) -> Table:
        return Table(self.spark, f"{self.root}/metrics", "event_month")


class ClosedDaysStream(StreamJob):
    """Maintain counts as of each day's cutoff, counting and storing late events separately.

    A row is late if its ``landed_at`` is at or after its event date's cutoff. A watermark would
    make lateness depend on micro-batch boundaries.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cutoff = add_seconds(utc_midnight("event_date"), DAY + GRACE_SECONDS)
        events_df = filter_not_null(with_event_time(stream_df), "event_date")
        return events_df.withColumn("late", F.col("landed_at") >= cutoff)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(METRIC_KEYS).agg(
            F.count_if(~F.col("late")).alias("on_time_events"),
            F.count_if("late").alias("late_events"),
        )
        run_in_parallel(
            self.spark,
            lambda: add_counts(self._counts(), counts_df, METRIC_KEYS, batch_id),
            lambda: self._late().append(batch_df.filter("late").drop("late"), batch_id),
        )

    def read(self) -> DataFrame:
        return self._counts().read()

    def read_late(self) -> DataFrame:
        """Return the events that missed their day's cutoff. Those days need reprocessing."""
        return self._late().read()

    def _counts(self) -> Table:
        return Table(self.spark, f"{self.root}/counts")

    def _late(self) -> Table:
        return Table(self.spark, f"{self.root}/late_events")
