"""Tests for the daily totals job and target maintenance. Invalid messages are intentional."""

import re
from datetime import UTC, datetime
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from receiptflow.functions.decoders import make_column_decoder, lenient_json
from receiptflow.schemas import RECEIPT_STRUCT, SALES_TOPIC
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.streaming.daily_totals import (
    reprocess_daily_totals,
    start_daily_totals,
)
from tests.compare import (
    assert_same_rows,
    with_read_counter,
    count_last_commit_rows,
    physical_plan,
    collect_rows,
    unreadable_except,
)
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    THREE_SALES,
    MICROSECOND,
    make_df,
    message,
    receipt,
    make_log_record,
)

TODAY = NOON.date()
MIDNIGHT = NOON + 12 * HOUR


@pytest.fixture
def target(spark, tmp_path):
    return DailyTarget(spark, tmp_path / "target")


def drain(arrivals, target, **options):
    start_daily_totals(
        arrivals.topics, target, drain=True, **options
    ).await_termination()


def consume(target, *records, **options):
    target.consume(make_df(target.spark, "receipt_log", records), **options)


def make_allowlist_decoder(*allowed_values):
    """Return a decoder that fails the job on any message not in `allowed_values`."""

    def parse(value):
        text = value.cast("string")
        return F.from_json(
            F.when(text.isin(*allowed_values), text).otherwise(F.raise_error(text)),
            RECEIPT_STRUCT,
        )

    return make_column_decoder(parse)


def collect_next_offsets(target):
    return {row.partition_id: row.next_offset for row in target.offsets().collect()}


def test_totals_accumulate_and_offsets_advance_past_invalid_messages(arrivals, target):
    arrivals.send(
        make_log_record(0, THREE_SALES[0]), make_log_record(1, THREE_SALES[1])
    )
    arrivals.send(
        make_log_record(2, THREE_SALES[2]),
        make_log_record(3, message(3)),
        make_log_record(9, message(2**31, 1.0)),
    )

    drain(arrivals, target, handler=None)

    assert_same_rows(
        target.totals(), [(1, TODAY, 1100.0), (2, TODAY, 600.0), (3, TODAY, 0.0)]
    )
    assert collect_next_offsets(target) == {0: 10}
    assert_same_rows(target.quarantine().select("reason"), [("store_id_out_of_range",)])


def test_duplicate_json_key_uses_last_value_in_new_session(spark, arrivals, tmp_path):
    target = DailyTarget(spark.newSession(), tmp_path / "target")
    arrivals.send(
        make_log_record(0, message(1, 2.0).replace('"receipt_id": 1', '"store_id": 5'))
    )
    drain(arrivals, target, handler=None)
    assert_same_rows(target.totals(), [(5, TODAY, 2.0)])


def test_file_source_handles_out_of_order_offsets_and_redeliveries(arrivals, target):
    first = make_log_record(70, message(1, 1.0))
    late = make_log_record(5, message(1, 2.0))
    arrivals.send(first, first, make_log_record(71, None))
    arrivals.send(late, first, make_log_record(71, None))

    for _ in range(2):
        drain(arrivals, target, handler=None)
        assert_same_rows(target.totals(), [(1, TODAY, 3.0)])
        assert (collect_next_offsets(target), target.quarantine().count()) == (
            {0: 72},
            1,
        )


def test_ordered_source_deduplicates_using_only_stored_offsets(target):
    records = [make_log_record(offset, sale) for offset, sale in enumerate(THREE_SALES)]
    consume(target, *records[:2], in_order=True)
    consume(
        target,
        *records,
        make_log_record(0, message(2, 1.0), partition=1),
        in_order=True,
    )

    assert_same_rows(target.totals(), [(1, TODAY, 1100.0), (2, TODAY, 601.0)])
    assert_same_rows(
        target.resume_offsets(), [(SALES_TOPIC, 0, 3), (SALES_TOPIC, 1, 1)]
    )
    assert not target.has_data("seen")


def test_seeded_target_resumes_from_offsets_and_preserves_other_rows(spark, target):
    seed_df = make_df(spark, "store_day_totals", [(1, TODAY, None), (2, TODAY, None)])
    offsets = [(SALES_TOPIC, 0, 2), (SALES_TOPIC, 1, 8), (SALES_TOPIC, 2, None)]
    target.seed(seed_df, make_df(spark, "stored_offsets", offsets))

    consume(
        target,
        *(make_log_record(offset, sale) for offset, sale in enumerate(THREE_SALES)),
    )

    assert_same_rows(target.totals(), [(1, TODAY, 800.0), (2, TODAY, None)])
    assert collect_next_offsets(target) == {0: 3, 1: 8, 2: None}
    with pytest.raises(ValueError, match="already holds data"):
        target.seed(seed_df)


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        ("UTC", [(1, TODAY, 1.0), (1, TODAY + DAY, 2.0)]),
        ("Asia/Tokyo", [(1, TODAY + DAY, 3.0)]),
    ],
)
def test_sale_date_rolls_over_at_midnight_in_target_time_zone(
    spark, tmp_path, zone, expected
):
    target = DailyTarget(spark, tmp_path, zone=zone)
    before_midnight = make_log_record(0, message(1, 1.0), MIDNIGHT - MICROSECOND)
    consume(target, before_midnight, make_log_record(1, message(1, 2.0), MIDNIGHT))
    assert_same_rows(target.totals(), expected)


def test_sale_date_can_use_processing_time(spark, tmp_path):
    target = DailyTarget(spark, tmp_path, by_batch_time=True)
    start_date = datetime.now(UTC).date()
    consume(target, make_log_record(0, message(1, 1.0)))
    assert start_date <= target.totals().first().sale_date <= datetime.now(UTC).date()


def test_reports_are_emitted_at_startup_and_periodically_until_job_stops(
    arrivals, target
):
    reports = Queue()
    arrivals.send(
        make_log_record(0, message(1, 1.0)),
        make_log_record(1, message(2, 2.0), MIDNIGHT),
    )

    def handler(snapshot):
        reports.put(collect_rows(snapshot.totals))

    with start_daily_totals(
        arrivals.topics, target, interval_seconds=0.2, handler=handler
    ) as job:
        assert reports.get_nowait() == []
        job.catch_up()
        while not reports.get(timeout=60):
            continue
        assert [reports.get(timeout=60) for _ in range(2)] == [
            [(TODAY + DAY, 2, 2.0)]
        ] * 2

    report_count = reports.qsize()
    consume(target, make_log_record(2, None, MIDNIGHT + DAY))
    assert target.report().isEmpty()
    assert reports.qsize() == report_count


def test_handler_failure_stops_job(arrivals, target):
    handler_results = [None]
    job = start_daily_totals(
        arrivals.topics,
        target,
        interval_seconds=0.1,
        handler=lambda _: handler_results.pop(),
    )
    with pytest.raises(IndexError):
        job.await_termination(timeout_seconds=60)


def test_strict_mode_fails_with_partition_and_offset_and_commits_nothing(
    arrivals, target, capsys
):
    arrivals.send(
        make_log_record(0, message(1, 1.0)), make_log_record(1, message("1", 1.0))
    )
    with pytest.raises(
        StreamingQueryException, match="partition 0, offset 1: bad_store_id"
    ):
        drain(arrivals, target, strict=True)
    assert collect_next_offsets(target) == {}
    assert capsys.readouterr().out == ""


def test_recovery_adds_repaired_sales_once(target):
    records = [
        make_log_record(0, message(1, 1.0)),
        make_log_record(1, message("1", "2.5")),
        make_log_record(2, ""),
    ]
    consume(target, *records)
    for _ in range(2):
        target.recover(lenient_json)
        consume(target, *records, decoder=lenient_json)
        assert_same_rows(target.totals(), [(1, TODAY, 3.5)])
        assert_same_rows(target.offsets(), [(SALES_TOPIC, 0, 3, 2, 3.5)])
        assert_same_rows(target.quarantine().select("msg_offset"), [(2,)])


def test_backfill_overwrites_date_partitions_and_is_idempotent(spark, target):
    seed_rows = [(1, TODAY, 9.0), (2, TODAY, 9.0), (2, TODAY + DAY, None)]
    target.seed(make_df(spark, "store_day_totals", seed_rows))
    archived_receipts = [receipt(1, 1, [(1, 1, 2.0)]), receipt(2, 1, None, NOON + DAY)]
    for _ in range(2):
        target.backfill(make_df(spark, "receipts", archived_receipts))
        assert_same_rows(target.totals(), [(1, TODAY, 2.0), (2, TODAY + DAY, None)])
        rejected_df = target.backfill_quarantine().select("store_id", "reasons")
        assert_same_rows(rejected_df, [(2, ["missing_items"])])


def test_rewound_offset_overrides_checkpoint(spark, arrivals, target, tmp_path):
    arrivals.send(
        make_log_record(0, message(1, 1.0)), make_log_record(1, message(1, 10.0))
    )
    drain(arrivals, target, handler=None, checkpoint=tmp_path / "checkpoint")
    target.replace_offsets(make_df(spark, "stored_offsets", [(SALES_TOPIC, 0, 1)]))
    drain(arrivals, target, handler=None, checkpoint=tmp_path / "checkpoint")
    assert_same_rows(target.totals(), [(1, TODAY, 21.0)])


def test_truncated_target_overrides_checkpoint(arrivals, target, tmp_path):
    arrivals.send(
        make_log_record(0, message(1, 1.0)), make_log_record(1, message(1, 10.0))
    )
    drain(arrivals, target, handler=None, checkpoint=tmp_path / "checkpoint")
    target.truncate()
    arrivals.send(make_log_record(2, message(1, 100.0)))
    drain(arrivals, target, handler=None, checkpoint=tmp_path / "checkpoint")
    assert_same_rows(target.totals(), [(1, TODAY, 111.0)])


def test_restart_does_not_decode_consumed_messages(arrivals, target):
    consumed_record = make_log_record(7, message(1, 1.0))
    late_message = message(1, 10.0)
    arrivals.send(consumed_record, make_log_record(8, "{cut off"))
    drain(arrivals, target, handler=None)
    manifest_before = target.manifest()

    drain(arrivals, target, handler=None, decoder=make_allowlist_decoder(late_message))
    assert target.manifest() == manifest_before
    arrivals.send(consumed_record, make_log_record(6, late_message))
    drain(arrivals, target, handler=None, decoder=make_allowlist_decoder(late_message))
    assert_same_rows(target.totals(), [(1, TODAY, 11.0)])


def test_consume_and_report_prune_date_partitions(target):
    consume(
        target,
        *(make_log_record(n, message(1, 1.0), NOON - n * DAY) for n in range(20)),
    )
    batch = make_log_record(50, message(1, 2.0)), make_log_record(
        19, message(1, 1.0), NOON - 19 * DAY
    )
    with (
        unreadable_except(f"{target.path}/seen", [TODAY, TODAY - 19 * DAY]),
        unreadable_except(f"{target.path}/totals", [TODAY]),
    ):
        consume(target, *batch)
        assert_same_rows(target.report(), [(TODAY, 1, 3.0)])
    assert re.search(
        r"PartitionFilters: .*sale_date#\d+ = 2024", physical_plan(target.report())
    )
    assert target.totals().groupBy().sum("total_sales_price").first()[0] == 22


def test_single_delta_writes_one_row_and_failed_merge_writes_nothing(spark, target):
    seed_rows = [(store_id, TODAY, None) for store_id in range(3)]
    target.seed(make_df(spark, "store_day_totals", seed_rows))
    deltas_df = make_df(spark, "total_deltas", [(1, 2, TODAY, 1.5)])

    with pytest.raises(Exception, match="disk full"):
        target.add_amounts(
            deltas_df.withColumn("amount", F.raise_error("disk full").cast("double"))
        )
    assert_same_rows(target.totals(), seed_rows)
    target.add_amounts(deltas_df)
    assert sum(count_last_commit_rows(target).values()) == 1
    assert_same_rows(target.totals(), [*seed_rows[:2], (2, TODAY, 1.5)])


@pytest.mark.parametrize(
    ("zone", "cutoff"), [("UTC", MIDNIGHT), ("Asia/Tokyo", NOON + 3 * HOUR)]
)
def test_reprocessing_recomputes_totals_only_from_start_date(
    spark, arrivals, tmp_path, zone, cutoff
):
    target = DailyTarget(spark, tmp_path / "target", zone=zone)
    seed_rows = [(1, TODAY, 3.0), (1, TODAY + DAY, 999.0), (2, TODAY + 5 * DAY, 999.0)]
    offsets_df = make_df(spark, "stored_offsets", [(SALES_TOPIC, 0, 3)])
    target.seed(make_df(spark, "store_day_totals", seed_rows), offsets_df)
    timestamps = [NOON, cutoff, cutoff - MICROSECOND, cutoff + HOUR, NOON]
    sales = [
        make_log_record(n, message(1, amount), timestamps[n])
        for n, amount in enumerate([1, 10, 2, 20, 4])
    ]
    arrivals.send(*sales, make_log_record(5, None), make_log_record(6, None, cutoff))
    options = {"handler": None, "checkpoint": tmp_path / "checkpoint"}
    drain(arrivals, target, **options)
    arrivals.send(make_log_record(0, message(1, 40.0), cutoff, partition=1))

    for _ in range(2):
        job = reprocess_daily_totals(
            arrivals.topics, target, TODAY + DAY, drain=True, **options
        )
        job.await_termination()
        assert_same_rows(target.totals(), [(1, TODAY, 7.0), (1, TODAY + DAY, 70.0)])
        assert_same_rows(target.quarantine().select("msg_offset"), [(5,), (6,)])
        assert collect_next_offsets(target) == {0: 7, 1: 1}
    with pytest.raises(ValueError, match="does not reach back"):
        reprocess_daily_totals(arrivals.topics, target, TODAY)


def test_batch_is_scanned_once_for_offsets_and_once_for_payloads(spark, target):
    records = [make_log_record(offset, message(1, 1.0)) for offset in (0, 64, 65, 128)]
    consume(target, *records[:2])
    log_df, rows_read = with_read_counter(make_df(spark, "receipt_log", records))

    target.consume(log_df)

    assert rows_read.value == 2 * len(records)
    assert count_last_commit_rows(target)["seen"] == 2
    target.consume(log_df)
    assert rows_read.value == 3 * len(records)
    assert_same_rows(target.totals(), [(1, TODAY, 4.0)])


@pytest.mark.parametrize(("zone", "passes"), [("UTC", 3), ("Asia/Tokyo", 4)])
def test_rewind_adds_one_scan_only_when_cutoff_splits_a_date(
    spark, tmp_path, zone, passes
):
    target = DailyTarget(spark, tmp_path, zone=zone)
    records = [
        make_log_record(0, message(1, 1.0), NOON + DAY),
        make_log_record(1, message(1, 2.0)),
    ]
    consume(target, *records)
    log_df, rows_read = with_read_counter(make_df(spark, "receipt_log", records))

    target.rewind_to(TODAY + DAY, log_df)

    assert rows_read.value <= passes * len(records)
    assert_same_rows(target.totals(), [(1, TODAY, 2.0)])
    consume(target, *records)
    assert_same_rows(target.totals(), [(1, TODAY, 2.0), (1, TODAY + DAY, 1.0)])


def test_later_batches_handle_duplicates_null_keys_and_empty_input(target):
    consume(target, make_log_record(0, message(1, 1.0)))
    manifest_before = target.manifest()
    consume(target)
    assert target.manifest() == manifest_before

    # Records with a null partition or offset cannot be deduplicated across batches.
    null_key_records = make_log_record(None, message(2, 2.0)), make_log_record(
        1, message(3, 4.0), partition=None
    )
    for _ in range(2):
        consume(
            target,
            *[
                make_log_record(1, message(1, 10.0)),
                make_log_record(2, None),
                *null_key_records,
            ]
            * 2,
        )

    assert_same_rows(
        target.totals(), [(1, TODAY, 11.0), (2, TODAY, 4.0), (3, TODAY, 8.0)]
    )
    assert_same_rows(target.quarantine().select("msg_offset"), [(2,)])
