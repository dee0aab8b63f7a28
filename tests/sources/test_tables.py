"""Tests for versioned tables: atomic commits, idempotent retries and partition overwrites."""

from datetime import date

import pytest

from retailmart.sources import tables
from retailmart.sources.files import Location
from retailmart.sources.tables import Table, publish
from tests.support import assert_rows, create_df, stopping_before_commit

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
ROWS = [(MONDAY, 1), (TUESDAY, 2), (None, 3)]


@pytest.fixture
def days(spark):
    return lambda *rows: create_df(spark, "day date, n int", rows)


@pytest.fixture
def reopen(spark, tmp_path, days):
    """Seed a table with ``ROWS`` and return a factory that opens it as another process would."""
    publish(days(*ROWS), str(tmp_path), "day")
    return lambda: Table(spark, str(tmp_path), "day")


def test_reader_keeps_snapshot_when_table_is_replaced(reopen, days):
    snapshot = reopen().read()
    reopen().replace(days((MONDAY, 9)))
    assert_rows(snapshot, ROWS)
    assert_rows(reopen().read(), [(MONDAY, 9)])


def test_append_is_atomic_and_idempotent_per_run(reopen, days):
    with stopping_before_commit():
        reopen().append(days((MONDAY, 9)), run=1)
    assert_rows(reopen().read(), ROWS)
    assert len(reopen().superseded_folders()) == 1

    for _ in range(2):
        reopen().append(days((MONDAY, 9)), run=1)
    assert_rows(reopen().read(), [*ROWS, (MONDAY, 9)])


def test_replace_partitions_does_not_rewrite_other_partitions(reopen, days):
    files = reopen().read({TUESDAY}).inputFiles()
    reopen().replace_partitions({MONDAY, None}, days((MONDAY, 9)))
    assert_rows(reopen().read(), [(MONDAY, 9), (TUESDAY, 2)])
    assert reopen().read({TUESDAY}).inputFiles() == files


def test_compaction_reduces_file_count_and_preserves_rows_and_run_id(reopen, days):
    reopen().append(days(*ROWS), run=7)
    reopen().compact()
    assert_rows(reopen().read(), ROWS * 2)
    assert len(reopen().read().inputFiles()) == 3
    assert reopen().includes(7)


def test_small_appends_keep_file_count_bounded_without_directory_listing(
    reopen, days, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_GENERATION", 3)
    monkeypatch.delattr(Location, "names")
    for run_id in range(17):
        reopen().append(days((MONDAY, run_id)), run_id)
        assert len(reopen().read({MONDAY}).inputFiles()) <= 5
    assert_rows(reopen().read(), [*ROWS, *((MONDAY, run_id) for run_id in range(17))])


@pytest.mark.parametrize("pointer", ["1", ""], ids=["stale", "half written"])
def test_reads_latest_version_despite_stale_or_truncated_pointer(
    spark, reopen, days, tmp_path, pointer
):
    reopen().replace(days((MONDAY, 9)))
    Location(spark.sparkContext, f"{tmp_path}/newest").overwrite_text(pointer)
    assert_rows(reopen().read(), [(MONDAY, 9)])


def test_stale_writer_fails_on_commit_conflict(reopen, days):
    stale_writer = reopen()
    reopen().append(days((MONDAY, 8)))
    with pytest.raises(FileExistsError):
        stale_writer.append(days((MONDAY, 9)))
    assert_rows(reopen().read(), [*ROWS, (MONDAY, 8)])


def test_append_rejects_schema_mismatch(reopen, days):
    with pytest.raises(ValueError, match="holds"):
        reopen().append(days().toDF("day", "other"))


def test_empty_table_preserves_schema(reopen, days):
    reopen().replace(days())
    assert reopen().read().dtypes == days().dtypes
    assert_rows(reopen().read(), [])


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
