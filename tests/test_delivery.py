"""Tests for failure handling under each delivery guarantee. Invalid messages are intentional."""

from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from receiptflow.plans.messages import quarantine_messages
from receiptflow.schemas import SALES_TOPIC
from receiptflow.sinks.all_time_target import AllTimeTarget
from receiptflow.sinks.archive import ReceiptArchive
from receiptflow.sinks.consumer_target import ConsumerTarget
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.streaming.delivery import (
    DeliveredSales,
    start_at_least_once,
    start_at_most_once,
    start_exactly_once,
)
from tests.compare import assert_same_rows, with_read_counter
from tests.made_up import (
    DAY,
    NOON,
    THREE_SALES,
    MICROSECOND,
    delete_last_checkpoint_commit,
    make_df,
    make_log_record,
)


@pytest.fixture
def log(spark, arrivals):
    """Stream two batches a day apart; the second has a sale of 800 for store 1 and an invalid message."""
    arrivals.send(
        make_log_record(0, THREE_SALES[0]), make_log_record(1, THREE_SALES[1])
    )
    arrivals.send(
        make_log_record(2, THREE_SALES[2], NOON + DAY),
        make_log_record(3, "{cut off", NOON + DAY),
    )
    return arrivals.stream(spark)


def run_with_replay(checkpoint, start_job, *args):
    start_job(*args, checkpoint=str(checkpoint), drain=True).await_termination()
    delete_last_checkpoint_commit(checkpoint)
    start_job(*args, checkpoint=str(checkpoint), drain=True).await_termination()


def sum_by_store(df, column="amount"):
    return dict(df.groupBy("store_id").sum(column).collect())


def test_at_least_once_redelivers_replayed_batch(spark, log, tmp_path):
    output = DeliveredSales(spark, tmp_path / "output")
    run_with_replay(tmp_path / "checkpoint", start_at_least_once, log, output.append)
    assert sum_by_store(output.read()) == {1: 1900.0, 2: 600.0}


def test_at_most_once_never_retries_a_failed_delivery(spark, log, tmp_path):
    output = DeliveredSales(spark, tmp_path / "output")
    offset_store = ConsumerTarget(spark, tmp_path / "progress")
    options = {"checkpoint": f"{tmp_path}/checkpoint", "drain": True}

    def fail_delivery(_):
        raise ConnectionError("the receiver is down")

    with pytest.raises(StreamingQueryException, match="the receiver is down"):
        start_at_most_once(
            log, offset_store, fail_delivery, **options
        ).await_termination()
    start_at_most_once(log, offset_store, output.append, **options).await_termination()

    assert sum_by_store(output.read()) == {1: 800.0}


def test_exactly_once_avoids_duplicates_after_replay_and_checkpoint_loss(
    spark, log, tmp_path
):
    target = DailyTarget(spark, tmp_path / "target")
    run_with_replay(tmp_path / "checkpoint", start_exactly_once, log, target)
    start_exactly_once(log, target, drain=True).await_termination()

    assert sum_by_store(target.totals(), "total_sales_price") == {1: 1100.0, 2: 600.0}
    assert_same_rows(target.offsets(), [(SALES_TOPIC, 0, 4, 3, 1700.0)])
    assert target.quarantine().count() == 1


def test_archive_is_partitioned_by_date_and_deduplicated(spark, log, tmp_path):
    archive = ReceiptArchive(spark, tmp_path / "archive")
    run_with_replay(tmp_path / "checkpoint", start_exactly_once, log, archive)

    today = NOON.date()
    expected = [(today, 2, 4, 900.0, 0), (today + DAY, 1, 2, 800.0, 1)]
    assert_same_rows(archive.daily_summary(), expected)
    assert archive.quarantine().first().msg_value == b"{cut off"
    partition_dirs = {
        Path(file).parent.name for file in archive.receipts().inputFiles()
    }
    assert partition_dirs == {"sale_date=2024-10-01", "sale_date=2024-10-02"}


def test_archive_handles_batch_with_no_valid_messages(spark, tmp_path):
    archive = ReceiptArchive(spark, tmp_path)
    for offset, value in enumerate([None, THREE_SALES[0]]):
        archive.consume(make_df(spark, "receipt_log", [make_log_record(offset, value)]))
        assert archive.receipts().count() == offset


def test_archive_scans_decoded_batch_once_per_table(spark, tmp_path, monkeypatch):
    counters = []

    def count_reads(df):
        df, counter = with_read_counter(df)
        counters.append(counter)
        return nullcontext(df)

    monkeypatch.setattr("receiptflow.sinks.consumer_target.cached", count_reads)
    archive = ReceiptArchive(spark, tmp_path)
    records = [make_log_record(0, THREE_SALES[0]), make_log_record(1, None)]
    archive.consume(make_df(spark, "receipt_log", records))

    assert [counter.value for counter in counters] == [
        len(archive.tables) * len(records)
    ]
    assert_same_rows(archive.daily_summary(), [(NOON.date(), 1, 2, 300.0, 1)])


def test_archive_tracks_offsets_with_duplicates_null_keys_and_empty_input(
    spark, tmp_path
):
    archive = ReceiptArchive(spark, tmp_path)
    latest_timestamp = NOON + MICROSECOND
    archive.consume(make_df(spark, "receipt_log", []))
    assert not archive.has_data("offsets")

    records = [
        make_log_record(0, THREE_SALES[0]),
        make_log_record(1, THREE_SALES[0], latest_timestamp),
        make_log_record(7, None, partition=1),
        make_log_record(None, THREE_SALES[1], None, topic=None, partition=None),
    ]
    archive.consume(make_df(spark, "receipt_log", records * 2))

    expected_offsets = [
        (SALES_TOPIC, 0, 2, None, latest_timestamp, 2, 600.0),
        (SALES_TOPIC, 1, 8, None, NOON, 0, 0.0),
        (None, None, None, None, None, 1, 600.0),
    ]
    assert_same_rows(archive.read("offsets"), expected_offsets)
    assert len(archive.read("offsets").inputFiles()) == 1
    expected_summary = [(NOON.date(), 2, 4, 600.0, 1), (None, 1, 2, 600.0, 0)]
    assert_same_rows(archive.daily_summary(), expected_summary)


def test_restart_does_not_double_count_opening_totals(spark, log, tmp_path):
    opening_totals_df = make_df(
        spark, "store_day_totals", [(1, NOON.date(), 5.0), (3, NOON.date(), None)]
    )
    for _ in range(2):
        target = AllTimeTarget(spark, tmp_path / "target")
        target.open_with(
            opening_totals_df, make_df(spark, "stored_offsets", [(SALES_TOPIC, 0, 1)])
        )
        start_exactly_once(log, target, drain=True).await_termination()
        assert_same_rows(
            target.totals(), [(1, 5.0, 805.0), (2, 0.0, 600.0), (3, 0.0, 0.0)]
        )


def test_quarantine_messages_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_df = quarantine_messages(spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        quarantine_messages(spark, awkward_tables, str(tmp_path)), first_run_df
    )
