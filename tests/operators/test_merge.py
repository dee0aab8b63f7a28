"""Keyed upserts."""

from datetime import date

import pytest

from retailmart.operators.merge import DuplicateKeyError, upsert
from retailmart.sources.tables import Table
from tests.support import assert_rows, create_df

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "month")


def merge(table, *rows):
    upsert(
        table,
        create_df(table.spark, "key int, month date, value string", rows),
        ["key"],
    )


def test_upsert_moves_rows_and_rewrites_only_partitions_with_replaced_rows(table):
    unchanged_rows = [(2, JANUARY, "old"), (3, FEBRUARY, "old")]
    merge(table, (1, JANUARY, "old"), (None, None, "old"), *unchanged_rows)
    february_files = set(table.read({FEBRUARY}).inputFiles())

    batch = [(1, FEBRUARY, "new"), (4, MARCH, "new"), (None, MARCH, "new")]
    merge(table, *batch)
    assert february_files < set(table.read({FEBRUARY}).inputFiles())
    merge(table, *batch)
    assert_rows(table.read(), batch + unchanged_rows)


@pytest.mark.parametrize("stored", [[], [(1, JANUARY, "old")]])
def test_upsert_rejects_entire_batch_with_duplicate_keys(table, stored):
    merge(table, *stored)
    with pytest.raises(DuplicateKeyError, match="'key': 2"):
        merge(table, (1, MARCH, "new"), (2, MARCH, "new"), (2, MARCH, "new"))
    assert_rows(table.read(), stored)
