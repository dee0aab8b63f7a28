"""Tests for the shared checkpoint directory, scratch scope cleanup and parallel actions."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from retailmart.workspace import (
    run_in_parallel,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
        file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)
