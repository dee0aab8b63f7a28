"""Shared fixtures for the Spark session and raw table directories."""

import pytest

from retailmart.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import data_dir, write_raw_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Local Spark session with a non-UTC time zone to catch time-zone-dependent results."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Directory of sample retail tables at the smallest scale factor."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and dirty text."""
    return write_raw_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    """Directory of empty tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request):
    """Raw table directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_folder")
