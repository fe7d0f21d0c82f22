"""Tests for checkpointing, caching and session configuration."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from quayside.session import checkpoint, persisted, get_shared_dir
from quayside.streaming.sinks import create_streaming_session


def make_fake_cluster_session(conf):
    """Return a stub cluster session, because a real session cannot change these settings after startup."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_checkpoint_uses_reliable_storage(spark):
    df = checkpoint(spark.range(0, 10, 1, 1))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert list(checkpoint_dir.glob("rdd-*/part-00000")) and df.count() == 10


def test_persisted_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(ZeroDivisionError), persisted(spark.range(3)) as df:
        df.count() / 0
    assert not df.storageLevel.useMemory


def test_streaming_session_extends_parent_conf_without_modifying_it(spark):
    original_conf = spark.conf.getAll
    streaming_conf = create_streaming_session(spark).conf
    assert "RocksDB" in streaming_conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert original_conf.items() <= streaming_conf.getAll.items()
    assert spark.conf.getAll == original_conf
