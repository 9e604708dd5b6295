"""Tests for the checkpoint, bounded collect, retry and concurrency helpers."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from pollweave import execution
from tests.support import SPARK_EXCEPTIONS


def test_cluster_requires_configured_checkpoint_dir():
    spark = Mock()
    spark.sparkContext.getCheckpointDir.return_value = spark.conf.get.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(spark)

    spark.conf.get.return_value = "hdfs:///shared"
    execution.get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(execution.collect_bounded(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        execution.collect_bounded(spark.range(4), "numbers", limit=3)
    with pytest.raises(ValueError, match="at most 3 numbers"):
        execution.collect_table(spark.range(4), "numbers", limit=3)


def test_retries_stop_on_success_or_at_max_retries():
    assert (
        execution.with_retries(
            Mock(side_effect=[OSError, OSError, "done"]), pause_seconds=0
        )
        == "done"
    )
    failing_action = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        execution.with_retries(failing_action, pause_seconds=0)
    assert failing_action.call_count == 1 + 10


def test_non_transient_error_is_not_retried():
    failing_action = Mock(side_effect=ValueError)
    with pytest.raises(ValueError):
        execution.with_retries(failing_action, pause_seconds=0)
    assert failing_action.call_count == 1


def test_corrupt_input_is_not_retried(spark, tmp_path):
    # The file is corrupt on purpose.
    (tmp_path / "broken.parquet").write_text("not a Parquet file")
    read_action = Mock(
        side_effect=spark.read.schema("n int").parquet(str(tmp_path)).collect
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        execution.with_retries(read_action, pause_seconds=0)
    assert read_action.call_count == 1


def test_connection_error_is_retried(spark):
    def raise_socket_exception():
        spark._jvm.scala.util.Failure(
            spark._jvm.java.net.SocketException("made up for the test")
        ).get()

    attempts = iter([raise_socket_exception, lambda: "done"])
    assert execution.with_retries(lambda: next(attempts)(), pause_seconds=0) == "done"


def test_failure_does_not_block_other_concurrent_actions(spark):
    other_action = Mock()
    with pytest.raises(KeyError):
        execution.run_concurrently(spark, Mock(side_effect=KeyError), other_action)
    other_action.assert_called_once()
