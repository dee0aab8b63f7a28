"""Tests for the raw table, log, metrics and document readers. Malformed lines are synthetic."""

import pytest

from retailmart.sources.documents import read_corpus
from retailmart.sources.event_logs import read_events, read_log_lines
from retailmart.sources.metric_files import get_metrics_location, read_metrics
from retailmart.sources.raw import read_order_statuses, read_raw
from tests.support import assert_rows, create_df


def test_read_raw_applies_declared_schema(spark, tmp_path):
    schema = "category string, extra int, PRODUCT_ID int, product_name string"
    source_df = create_df(spark, schema, [("Home", 0, 7, "kettle")])
    source_df.write.parquet(f"{tmp_path}/raw_products.parquet")
    products = read_raw(spark, str(tmp_path), "raw_products")
    assert products.dtypes[0] == ("product_id", "bigint")
    assert_rows(products, [(7, "kettle", "Home")])


def test_malformed_log_line_yields_null_fields_unless_dropped(spark, tmp_path):
    lines = b'{"user_id": 7}\r\n\n \t\n{"user_id": \n{"user_id":\r8}'
    (tmp_path / "day 1+2%.jsonl").write_bytes(lines)
    assert_rows(
        read_events(spark, str(tmp_path)).select("user_id"), [("7",), (None,), ("8",)]
    )
    assert_rows(
        read_events(spark, str(tmp_path), True).select("user_id"), [("7",), ("8",)]
    )
    file_names = read_log_lines(spark, str(tmp_path)).select("file_name").distinct()
    assert_rows(file_names, [("day 1+2%.jsonl",)])


def test_read_metrics_reads_single_file_and_returns_empty_when_missing(spark, tmp_path):
    path = tmp_path / "metrics.jsonl"
    assert_rows(read_metrics(spark, str(path)), [])
    path.write_text(
        '{"event_date": "soon", "event_count": "3", "unique_users": 2}\n\n{"event_co'
    )
    for location in (path, tmp_path):
        assert_rows(read_metrics(spark, str(location)), [("soon", None, None, 2)])


def test_metrics_location_strips_slashes_around_prefix():
    assert get_metrics_location("/data/", "/a/b/") == "/data/a/b/metrics_by_day.jsonl"
    assert get_metrics_location("/data", "") == "/data/metrics_by_day.jsonl"


def test_read_corpus_reads_only_top_level_markdown_files(spark, tmp_path):
    folder = tmp_path / "team docs"
    corpus = {"a.md": "é\r\nb", "it's 100% a+b.md": "c"}
    corpus |= {"empty.md": "", "_index.md": "d", ".md": "e"}
    ignored_files = dict.fromkeys(
        ["a.MD", "a.md.bak", "old/b.md", "year=2020/c.md", "d.md/e.md"], "x"
    )
    for name, content in (corpus | ignored_files).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(f" {content}\n".encode() if content else b"")
    assert_rows(read_corpus(spark, str(folder)), corpus.items())


def test_read_corpus_returns_no_rows_for_empty_folder(spark, tmp_path):
    assert_rows(read_corpus(spark, str(tmp_path)), [])


def test_read_order_statuses_rejects_mismatched_header(spark, tmp_path):
    path = tmp_path / "statuses.csv"
    path.write_text("description,status\nOn hold,ON_HOLD\n")
    with pytest.raises(Exception, match="header"):
        read_order_statuses(spark, str(path)).collect()
