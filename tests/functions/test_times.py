"""Tests for strict date and timestamp parsing and UTC arithmetic."""

from datetime import date, datetime

from retailmart.functions import times
from tests.support import assert_rows, create_df


def test_parse_event_time_requires_valid_timestamp_with_iso_basic_offset(spark):
    expected = {
        "2025-03-04T09:15:00Z": datetime(2025, 3, 4, 9, 15),
        "2025-03-04T01:15:00+09": datetime(2025, 3, 3, 16, 15),
        "2025-03-04T22:15:00-0330": datetime(2025, 3, 5, 1, 45),
        "2024-02-29T00:00:00-00": datetime(2024, 2, 29),
        "2025-02-29T00:00:00Z": None,
        "2025-03-04T24:00:00Z": None,
        "2025-03-04T23:59:60Z": None,
        "2025-03-04T09:15:00+0160": None,
        "2025-03-04T09:15:00+05:30": None,
        "2025-03-04T09:15:00.123Z": None,
        "2025-03-04T09:15:00": None,
        "2025-03-04 09:15:00Z": None,
        "2025-03-04T09:15:00Z\n": None,
        " 2025-03-04T09:15:00Z": None,
        "2025-03-04": None,
        "": None,
        None: None,
    }
    df = create_df(spark, "text string", zip(expected))
    assert_rows(df.select("text", times.parse_event_time("text")), expected.items())


def test_date_parsing_is_strict_and_only_prefix_parser_allows_trailing_text(spark):
    day = date(2024, 1, 26)
    expected = [
        ("2024-01-26", day, day),
        ("2024-01-26 10:00:00", None, day),
        ("2024-01-26x", None, day),
        *(
            (invalid, None, None)
            for invalid in ("2024-1-26", "26.01.2024", "2024-02-30", "2024", "", None)
        ),
    ]
    df = create_df(spark, "text string", [row[:1] for row in expected])
    parsed_df = df.select(
        "text", times.parse_strict_date("text"), times.parse_date_prefix("text")
    )
    assert_rows(parsed_df, expected)


def test_days_time_buckets_and_durations_round_down_before_epoch(spark):
    start = datetime(1970, 1, 1)
    end = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    result_df = create_df(
        spark, "start timestamp, end timestamp", [(start, end)]
    ).select(
        times.utc_day("end"),
        times.time_bucket_start("end", times.HOUR),
        times.seconds_between("start", "end"),
        times.seconds_between("end", "start"),
    )
    assert_rows(result_df, [(date(1969, 12, 31), datetime(1969, 12, 31, 23), -1, 0)])


def test_timestamp_round_trips_through_microseconds():
    timestamp = times.utc("9999-12-31T02:00:00.000001+02:00")
    assert times.from_micros(times.to_micros(timestamp)) == timestamp
