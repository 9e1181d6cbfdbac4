"""Tests for the shared scratch directory, caching and Spark session settings."""

from types import SimpleNamespace

import pytest

from receiptflow.session import temporary_settings
from receiptflow.streaming.store_activity import StoreActivity
from receiptflow.workspace import cached, new_scratch_path
from tests.made_up import message, make_log_record

HIGH_SHUFFLE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2000"}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "edges").startswith(
        "hdfs:///shared/receiptflow/edges-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "edges")


def test_small_cached_batch_is_coalesced_to_one_partition(spark):
    with temporary_settings(spark, HIGH_SHUFFLE_PARTITIONS_CONF):
        with cached(spark.range(100).selectExpr("id % 9").distinct()) as batch:
            assert batch.rdd.getNumPartitions() == 1


def test_state_partitions_follow_default_parallelism_without_changing_session_conf(
    spark, arrivals, tmp_path
):
    arrivals.send(make_log_record(0, message(1, 1.0)))
    with temporary_settings(spark, HIGH_SHUFFLE_PARTITIONS_CONF):
        spark.conf.unset("spark.sql.shuffle.partitions")
        job = StoreActivity(spark, tmp_path / "view").start(
            arrivals.stream(spark), drain=True
        )
        assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
    job.await_termination()

    state = job.query.lastProgress.stateOperators[0]
    assert state.numShufflePartitions == max(spark.sparkContext.defaultParallelism, 8)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
