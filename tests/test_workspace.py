"""Tests for session defaults, the shared checkpoint directory and parallelism helpers."""

from functools import partial
from unittest.mock import Mock

import pytest

from barrelmart.session import DEFAULT_SETTINGS, build_session
from barrelmart.workspace import run_concurrently, shared_folder, ensure_min_parallelism


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///scratch")
    assert shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", None))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert shared_folder(make_mock_session("local[8]", None)).startswith(str(tmp_path))


def test_defaults_do_not_override_explicit_config(spark, configure):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == DEFAULT_SETTINGS[key]
    configure(key, "false")
    assert build_session().conf.get(key) == "false"


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_min_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, partial(divmod, 1, 0)])
