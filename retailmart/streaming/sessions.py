"""Streaming jobs for user sessionization and purchase attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.times import MINUTE, add_seconds, time_bucket_start, utc_day
from retailmart.operators.joins import filter_not_null, lookup
from retailmart.operators.merge import upsert
from retailmart.operators.sequences import merge_spans
from retailmart.sources.event_logs import with_event_time
from retailmart.sources.tables import Table, get_distinct_days
from retailmart.streaming.job import StreamJob
from retailmart.workspace import run_in_parallel, materialize

# Inactivity longer than this ends a session.
SESSION_GAP_SECONDS = 30 * MINUTE

# Lookback window for attributing a purchase to page views.
ATTRIBUTION_WINDOW_SECONDS = 30 * MINUTE


class UserSessionsStream(StreamJob):
    """Sessionize each user's events. A late event can extend or merge existing sessions."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_not_null(
            with_event_time(stream_df), "user_id", "event_ts"
        ).select("user_id", "event_ts", "event_type")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into gap-sized time buckets: events in one bucket always share a session.
        spans_df = (
            batch_df.groupBy(
                "user_id",
                time_bucket_start("event_ts", SESSION_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min("event_ts").alias("started_at"),
                F.max("event_ts").alias("ended_at"),
                F.count("*").alias("events"),
                F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            )
            .drop("slot")
        )
        table, affected_df = self._sessions(), None
        if table.exists():
            spans_df = materialize(spans_df)
            affected_df = materialize(_find_affected_sessions(table, spans_df))
            spans_df = spans_df.unionByName(affected_df.drop("ended_on"))
        sessions_df = merge_spans(spans_df, ["user_id"], SESSION_GAP_SECONDS)
        updates_df = sessions_df.withColumn("ended_on", utc_day("ended_at"))
        keys = ["ended_on", "user_id", "started_at"]
        upsert(
            table, updates_df, keys, batch_id, obsolete=affected_df, known_unique=True
        )

    def read(self) -> DataFrame:
        return self._sessions().read().drop("ended_on")

    def _sessions(self) -> Table:
        return Table(self.spark, f"{self.root}/sessions", "ended_on")


class PurchaseAttributionStream(StreamJob):
    """Count the page views in each purchase's attribution window, regardless of arrival order.

    Views and purchases are partitioned by the purchase dates they can affect, so a view just before
    midnight is written to two partitions. Each (user, day) can then be computed independently from
    at most one row per second, and a batch recomputes only the pairs it affects.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_view = F.col("event_type") == "page_view"
        touchpoints_df = stream_df.filter(
            F.col("event_type").isin("page_view", "purchase")
        )
        window_end_day = utc_day(add_seconds("event_ts", ATTRIBUTION_WINDOW_SECONDS))
        attribution_days = F.when(
            is_view, F.array_distinct(F.array("event_date", window_end_day))
        )
        return filter_not_null(
            with_event_time(touchpoints_df), "user_id", "event_ts"
        ).select(
            "user_id",
            "event_ts",
            is_view.alias("viewed"),
            F.explode(attribution_days.otherwise(F.array("event_date"))).alias("day"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        touchpoints, combined_df = self._touches(), batch_df
        if touchpoints.exists():
            affected_keys_df = materialize(batch_df.select("user_id", "day").distinct())
            days = get_distinct_days(affected_keys_df, "day")
            existing_df = lookup(
                touchpoints.read(days),
                affected_keys_df,
                ["user_id", "day"],
                "left_semi",
            )
            combined_df = batch_df.unionByName(existing_df)
        keys = ["day", "user_id", "purchased_at"]
        run_in_parallel(
            self.spark,
            lambda: touchpoints.append(batch_df, batch_id),
            lambda: upsert(
                self._purchases(),
                _attribute_purchases(combined_df),
                keys,
                batch_id,
                known_unique=True,
            ),
        )

    def read(self) -> DataFrame:
        return self._purchases().read().drop("day")

    def _touches(self) -> Table:
        return Table(self.spark, f"{self.root}/touches", "day")

    def _purchases(self) -> Table:
        return Table(self.spark, f"{self.root}/purchases", "day")


def _find_affected_sessions(sessions: Table, spans_df: DataFrame) -> DataFrame:
    """Return existing sessions within the session gap of their user's daily range of new events."""
    bounds_df = spans_df.groupBy("user_id", utc_day("started_at").alias("day")).agg(
        add_seconds(F.min("started_at"), -SESSION_GAP_SECONDS).alias("reach_from"),
        add_seconds(F.max("ended_at"), SESSION_GAP_SECONDS).alias("reach_to"),
    )
    first_day = spans_df.agg(F.unix_date(utc_day(F.min("started_at")))).first()[0]
    days = {
        day
        for day in sessions.partitions()
        if first_day is not None and day >= first_day - 1
    }
    overlaps = (F.col("ended_at") >= F.col("reach_from")) & (
        F.col("started_at") <= F.col("reach_to")
    )
    return lookup(sessions.read(days), bounds_df, "user_id", "left_semi", overlaps)


def _attribute_purchases(touchpoints_df: DataFrame) -> DataFrame:
    """Count each purchase's views as the difference of two running counts, avoiding a range join."""
    per_second_df = touchpoints_df.groupBy("user_id", "day", "event_ts").agg(
        F.bool_or("viewed").alias("viewed"), F.bool_or(~F.col("viewed")).alias("bought")
    )
    running_window = Window.partitionBy("user_id", "day").orderBy(
        F.unix_seconds("event_ts")
    )
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -ATTRIBUTION_WINDOW_SECONDS - 1
    )
    viewed_at = F.when(F.col("viewed"), F.col("event_ts"))
    return (
        per_second_df.withColumns(
            {
                "views": F.count(viewed_at).over(running_window)
                - F.count(viewed_at).over(expired_window),
                "latest": F.max(viewed_at).over(running_window),
            }
        )
        .filter("bought")
        .select(
            "user_id",
            F.col("event_ts").alias("purchased_at"),
            "views",
            F.when(F.col("views") > 0, F.col("latest")).alias("last_view_at"),
            "day",
        )
    )
