"""End-to-end tests for CLI commands, chained as a scheduler would run them."""

import json
import shlex

import pytest

from retailmart.cli import main
from retailmart.plans.retail import sql
from retailmart.sources.tables import Table
from tests.support import assert_matches_duckdb, connect_duckdb, create_df


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a command, checks its exit code and parses its JSON output."""

    def run_command(command, exit_code=0):
        assert main(shlex.split(command), spark) == exit_code
        stdout_lines = capsys.readouterr().out.splitlines()
        return [json.loads(line) for line in stdout_lines if line.startswith("{")]

    return run_command


def test_logs_to_summary(spark, run, tmp_path):
    log_path = tmp_path / "log.jsonl"
    log_path.write_text(
        '{"user_id": "u", "event_type": "login", "timestamp": "2025-01-01T00:00:00Z"}'
    )
    run(f"daily-metrics --logs {log_path} --output {tmp_path} --prefix shop")
    assert run(f"list-metrics --output {tmp_path} --prefix shop") == [
        {
            "event_date": "2025-01-01",
            "event_type": "login",
            "event_count": 1,
            "unique_users": 1,
        }
    ]
    (summary,) = run(f"summarize-metrics --output {tmp_path} --prefix shop")
    assert summary["events_by_type"] == {"login": 1}
    run(f"land-events --logs {log_path} --output {tmp_path}")
    assert Table(spark, f"{tmp_path}/events").read().count() == 1


def test_failed_checks_return_nonzero_exit_code(run, odd_folder, tmp_path):
    run(f"build-marts --raw {odd_folder} --output {tmp_path}")
    assert len(run(f"check-marts --output {tmp_path}", exit_code=1)) == 6
    (product,) = run(
        f"query-marts --output {tmp_path} --sql 'FROM dim_products SELECT * LIMIT 1'"
    )
    assert "category" in product
    freshness_command = f"check-freshness --raw {odd_folder} --at 2025-04-29"
    assert run(freshness_command)[0]["status"] == "warn"
    assert (
        run(f"{freshness_command} --error-hours 30", exit_code=1)[0]["status"]
        == "error"
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("store-metrics", "daily_metrics"),
        ("store-metrics --day 2025-04-01", "daily_metrics"),
        ("merge-loads --lookback-days 7", "fct_orders_merged"),
        ("snapshot-customers --at 2025-05-01T02:00", "customer_history/history"),
        ("run-warehouse --at 2025-04-04", "warehouse/run_log"),
        ("archive-events", "event_archive"),
        ("stream --job closed-days", "closed-days/counts"),
    ],
)
def test_jobs_write_output_tables(spark, run, odd_folder, tmp_path, command, table):
    run(f"{command} --raw {odd_folder} --output {tmp_path}")
    run(f"compact-table --table {tmp_path}/{table}")
    assert not Table(spark, f"{tmp_path}/{table}").read().isEmpty()


def test_report_writes_table_with_same_name(spark, run, odd_folder, tmp_path):
    run(f"report --name sales_daily_trend --raw {odd_folder} --output {tmp_path}")
    report_df = Table(spark, f"{tmp_path}/sales_daily_trend").read()
    assert_matches_duckdb(
        report_df, connect_duckdb(odd_folder).sql(sql.SALES_DAILY_TREND)
    )


def test_index_and_search(spark, run, tmp_path):
    docs_dir = tmp_path / "docs"
    docs_dir.mkdir()
    path_args = f"--docs {docs_dir} --index {tmp_path}/index"
    (docs_dir / "a.md").write_text("Nothing to see")
    run(f"build-index {path_args}")
    (docs_dir / "slow_queue.md").write_text("The queue is slow")
    run(f"refresh-index {path_args}")
    assert [row["doc_id"] for row in run(f"list-documents --docs {docs_dir}")] == [
        "a",
        "slow_queue",
    ]
    assert [row["title"] for row in run(f"search {path_args} --query queue")] == [
        "Slow Queue",
        "A",
    ]

    requests_df = create_df(
        spark, "request_id bigint, q string, k int", [(1, "slow", 1)]
    )
    requests_df.write.parquet(f"{tmp_path}/requests")
    run(
        f"answer-requests {path_args} --requests {tmp_path}/requests --output {tmp_path}"
    )
    assert Table(spark, f"{tmp_path}/answers").read().first().doc_id == "slow_queue"
