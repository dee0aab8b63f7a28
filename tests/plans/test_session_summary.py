"""Tests for session summaries against hand-computed results at different hot key thresholds."""

from datetime import datetime

import pytest

from retailmart.plans.events.sessions import summarize_sessions
from retailmart.sources.event_logs import with_event_time
from retailmart.sources.raw import read_raw
from tests.support import (
    assert_rows,
    get_physical_plan,
    get_pushed_filters,
    create_raw_df,
    write_raw_tables,
)

TEN = datetime(2025, 3, 1, 10)
ELEVEN = datetime(2025, 3, 1, 11)

# Synthetic events, some with deliberately invalid timestamps.
EVENTS = [
    *[
        ("e1", "u1", "login", "2025-03-01T10:00:00Z", "big", landed_at)
        for landed_at in (TEN, TEN, ELEVEN)
    ],
    # The same instant in a different timestamp format counts as a distinct event.
    ("e1", "u1", "login", "2025-03-01T10:00:00+00", "big", TEN),
    ("e1", "u1", "login", "2025-03-01T10:00:00-00", "big", TEN),
    ("e1", "u1", "login", "2025-03-01T11:30:00+0130", "big", TEN),
    ("e1", "u2", "login", "2025-03-01T10:00:00Z", "big", TEN),
    ("e1", "u1", "login", "2025-03-01T11:00:00Z", "big", TEN),
    ("e2", None, "purchase", "2025-03-01T11:00:00Z", "big", TEN),
    *[
        (None, None, None, "2025-03-01T10:00:00Z", session_id, TEN)
        for session_id in ("big", "", None) * 2
    ],
    ("e3", "u3", "login", "2025-03-01T24:00:00Z", "big", TEN),
    ("e3", "u3", "login", "2025-03-01T23:59:60Z", "big", TEN),
    ("e4", "u3", "login", None, "untimed", TEN),
]


@pytest.mark.parametrize("hot_rows", [1, 5, 100])
def test_duplicate_and_null_handling_is_independent_of_hot_key_threshold(
    spark, hot_rows
):
    summary = summarize_sessions(
        with_event_time(create_raw_df(spark, "raw_events", EVENTS)), hot_rows
    )
    expected = [
        ("big", TEN, ELEVEN, 8, 2, "login", "purchase", True),
        ("", TEN, TEN, 1, 0, None, None, False),
    ]
    assert_rows(summary, expected)


def test_hot_session_filters_are_pushed_down_to_scan(spark, tmp_path):
    events = read_raw(
        spark, write_raw_tables(tmp_path, {"raw_events": EVENTS}), "raw_events"
    )
    plan = get_physical_plan(summarize_sessions(with_event_time(events), hot_rows=5))
    regular_filters, hot_filters = get_pushed_filters([plan], "session_id")
    assert (
        "Not(EqualTo(session_id,big))" in regular_filters
        and " EqualTo(session_id,big)" in hot_filters
    )
