"""Tests that results stay correct when Spark recomputes cached partitions after executor loss.

Caching is disabled to simulate the worst case. Null message values are intentionally invalid.
"""

import pytest

from receiptflow.sinks.consumer_target import ConsumerTarget
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.streaming.delivery import (
    DeliveredSales,
    start_at_most_once,
    start_consumer,
)
from receiptflow.streaming.running_totals import RunningTotals
from tests.compare import assert_same_rows
from tests.made_up import THREE_SALES, make_log_record

EXPECTED_TOTALS = [(1, 1100.0), (2, 600.0)]


@pytest.fixture
def topics(spark, arrivals, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df: df)
    arrivals.send(make_log_record(0, THREE_SALES[0]), make_log_record(1, None))
    arrivals.send(
        make_log_record(2, THREE_SALES[1]),
        make_log_record(3, THREE_SALES[2]),
        make_log_record(4, None),
    )
    return arrivals.topics


def test_running_totals_update_state_once(spark, topics, tmp_path):
    job = RunningTotals(spark, tmp_path / "job")
    job.start(topics, handler=None, drain=True).await_termination()
    assert_same_rows(job.totals(), EXPECTED_TOTALS)
    assert job.quarantine().count() == 2


def test_daily_totals_and_offsets_stay_consistent(spark, topics, tmp_path):
    target = DailyTarget(spark, tmp_path / "target")
    start_consumer(topics, target, topics=None, drain=True).await_termination()
    assert_same_rows(target.totals().drop("sale_date"), EXPECTED_TOTALS)
    assert_same_rows(target.offsets().select("next_offset", "valid_count"), [(5, 3)])


def test_at_most_once_delivers_batch_after_committing_offsets(spark, topics, tmp_path):
    offset_store = ConsumerTarget(spark, tmp_path / "progress")
    output = DeliveredSales(spark, tmp_path / "output")
    job = start_at_most_once(
        topics.stream(spark), offset_store, output.append, drain=True
    )
    job.await_termination()
    assert_same_rows(output.read().groupBy("store_id").sum("amount"), EXPECTED_TOTALS)
