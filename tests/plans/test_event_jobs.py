"""Test publishing, rerunning and summarizing metrics. Malformed lines are synthetic test data."""

import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from retailmart.plans.events import landing, metrics, queries, sessions, sql, summary
from retailmart.sources.event_logs import EVENT_FIELDS, with_event_time
from retailmart.sources.metric_files import read_metric_lines, read_metrics
from retailmart.sources.raw import read_raw
from retailmart.sources.tables import Table
from tests.support import (
    assert_rows,
    assert_matches_duckdb,
    connect_duckdb,
    create_df,
    create_raw_df,
    stopping_before_commit,
)

METRICS = [
    (None, None, 1, 0),
    ("2025-05-01", "page_view", 3, 2),
    ("2025-05-01", "signup", 1, 1),
    ("2025-05-02", "", 1, 0),
]


@pytest.fixture
def logs(tmp_path):
    events = [
        (None, "", "2025-05-01T23:30:00-0100"),
        ("ann", "signup", "2025-05-01T10:00:00Z"),
        ("ann", "page_view", "2025-05-01T09:00:00Z"),
        ("ann", "page_view", "2025-05-01T09:00:00Z"),
        (7, "page_view", "2025-05-02T01:00:00+09"),
    ]
    lines = [
        json.dumps(dict(zip(["user_id", "event_type", "timestamp"], e))) for e in events
    ]
    path = tmp_path / "log.jsonl"
    path.write_text("\n".join([*lines, "", '{"user_id": "cut']))
    return path


def test_metrics_are_published_as_sorted_json_lines(spark, logs, tmp_path):
    output_path = metrics.run_daily_metrics(spark, str(logs), str(tmp_path), "site")
    assert output_path == f"{tmp_path}/site/metrics_by_day.jsonl"
    files = sorted(read_metric_lines(spark, output_path).inputFiles())
    lines = [
        line
        for url in files
        for line in Path(urlparse(url).path).read_text().splitlines()
    ]
    fields = ["event_date", "event_type", "event_count", "unique_users"]
    assert [tuple(map(json.loads(line).get, fields)) for line in lines] == METRICS


def test_interrupted_run_preserves_metrics_and_rerun_overwrites_them(
    spark, logs, tmp_path
):
    output_path = metrics.run_daily_metrics(spark, str(logs), str(tmp_path))
    logs.write_text('{"event_type": "login"}')
    with stopping_before_commit():
        metrics.run_daily_metrics(spark, str(logs), str(tmp_path))
    assert_rows(read_metrics(spark, output_path), METRICS)
    metrics.run_daily_metrics(spark, str(logs), str(tmp_path))
    assert_rows(read_metrics(spark, output_path), [(None, "login", 1, 0)])


def test_summary_depends_only_on_published_files(spark, logs, tmp_path):
    start, end = date(2025, 5, 1), date(2025, 5, 2)
    result = summary.run_logs_to_summary(spark, str(logs), str(tmp_path))
    logs.unlink()
    assert_rows(result, [(6, 3, 2, start, end, 3)])
    assert summary.summarize_published(spark, str(tmp_path)).first().asDict(True) == {
        "total_events": 6,
        "events_by_type": {"page_view": 3, "signup": 1, "unknown": 2},
        "date_range": {"start": start, "end": end},
        "daily_unique_users_sum": 3,
    }


def test_missing_metrics_yield_zero_counts_and_null_date_range(spark, tmp_path):
    assert summary.summarize_published(spark, str(tmp_path)).collect() == [
        (0, {}, None, 0)
    ]


def test_malformed_metric_lines_are_skipped_and_logged(spark, caplog):
    lines = create_df(
        spark, "line string", [('{"event_count": 2}',), ("",), ("{oops",)]
    )
    assert_rows(summary.parse_metric_records(lines), [(None, None, 2, None)])
    assert "Skipping 1 malformed metric lines, such as '{oops'" in caplog.text


def test_rerun_overwrites_one_partition_and_handles_timezone_offsets(spark, tmp_path):
    def make_events(*timestamps):
        rows = [
            ("e", "ann", "login", ts, "s", datetime(2025, 5, 9)) for ts in timestamps
        ]
        return create_raw_df(spark, "raw_events", rows)

    day = date(2025, 5, 2)
    other_day = date(2025, 5, 3)
    root = str(tmp_path)
    initial_events = make_events("2025-05-02T12:00:00Z", "2025-05-03T12:00:00Z", "bad")
    late_events = make_events(
        "2025-05-01T23:00:00-02", "2025-05-03T01:00:00+02", "2025-05-03T13:00:00Z", None
    )
    metrics.store_daily_metrics(initial_events, root)
    unchanged_files = (
        Table(spark, root, "event_date").read({other_day, None}).inputFiles()
    )
    for _ in range(2):
        stored = metrics.rerun_day(initial_events.union(late_events), root, day)
        assert_rows(
            stored,
            [(day, "login", 3, 1), (other_day, "login", 1, 1), (None, "login", 1, 1)],
        )
    assert set(unchanged_files) < set(stored.inputFiles())


def test_landing_is_idempotent(spark, odd_folder, tmp_path):
    lines = read_raw(spark, odd_folder, "event_lines")
    landing.land_events(lines, str(tmp_path))
    landed = landing.land_events(lines, str(tmp_path))
    assert_matches_duckdb(landed, connect_duckdb(odd_folder).sql(sql.EVENT_LOG_LANDING))


def test_every_non_blank_line_is_either_accepted_or_quarantined(
    spark, odd_folder, tmp_path
):
    lines = read_raw(spark, odd_folder, "event_lines")
    rejected = landing.land_with_quarantine(
        lines, f"{tmp_path}/events", f"{tmp_path}/quarantine"
    )
    accepted = Table(spark, f"{tmp_path}/events").read()
    expected = [(row.line_id,) for row in lines.collect() if row.line.strip()]
    assert_rows(accepted.select("line_id").union(rejected.select("line_id")), expected)


def test_json_export_matches_python_json_dumps(spark, folder):
    events = read_raw(spark, folder, "raw_events").select(*EVENT_FIELDS).collect()
    expected = [(json.dumps(event.asDict(), sort_keys=True),) for event in events]
    assert_rows(queries.events_sorted_json_export(spark, folder), expected)


def test_splitting_skewed_sessions_preserves_transitions(spark, odd_folder):
    events = with_event_time(read_raw(spark, odd_folder, "raw_events"))
    expected = connect_duckdb(odd_folder).sql(sql.EVENT_TRANSITIONS)
    assert_matches_duckdb(sessions.transitions(events, hot_rows=3), expected)
