"""Tests that stored tables handle sentinel timestamps whose UTC date is in year 0 or 10000."""

from datetime import datetime

import pytest

from retailmart.plans.events import queries as events
from retailmart.sources.raw import stream_raw
from retailmart.streaming.metrics import DailyMetricsStream
from retailmart.streaming.sessions import PurchaseAttributionStream, UserSessionsStream
from tests.support import assert_rows, create_raw_df, write_raw_tables

TIMES = ["0001-01-01T00:00:00+01", "9999-12-31T23:59:59Z", "9999-12-31T23:59:59-05"]
DAYS = ["0000-12-31", "9999-12-31", "+10000-01-01"]


def make_extreme_time_events(event_type):
    return [("e", "u", event_type, ts, "s", datetime(2025, 4, 1)) for ts in TIMES]


def test_metrics_day_rerun_preserves_extreme_dates(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path, {"raw_events": make_extreme_time_events("login")}
    )
    result = events.metrics_day_rerun(spark, folder).selectExpr("string(event_date)")
    assert_rows(result, zip(DAYS))


@pytest.mark.parametrize(
    ("kind", "figures", "expected"),
    [
        (
            DailyMetricsStream,
            ["string(event_date)", "event_count"],
            [(day, count) for day in DAYS for count in (1, 2)],
        ),
        (UserSessionsStream, ["events", "purchases"], [(3, 2)] * 3),
        (PurchaseAttributionStream, ["views"], [(1,)] * 3),
    ],
)
def test_restarted_stream_processes_second_batch(
    spark, tmp_path, kind, figures, expected
):
    purchases = make_extreme_time_events("purchase")
    for rows in (purchases, purchases + make_extreme_time_events("page_view")):
        create_raw_df(spark, "raw_events", rows).write.parquet(
            f"{tmp_path}/raw_events.parquet", "append"
        )
        job = kind(spark, f"{tmp_path}/job")
        job.catch_up(stream_raw(spark, str(tmp_path), "raw_events"))
    assert_rows(job.read().selectExpr(*figures), expected)
