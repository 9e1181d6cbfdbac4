"""The running-totals job, batch by batch. Invalid messages are corrupted on purpose."""

import json
from pathlib import Path
from queue import Queue
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from receiptflow.schemas import SALES_TOPIC, WEB_TOPIC
from receiptflow.session import temporary_settings
from receiptflow.sinks.snapshots import Snapshot, SnapshotRecorder
from receiptflow.streaming.running_totals import RunningTotals
from tests.compare import assert_same_rows
from tests.made_up import (
    THREE_SALES,
    delete_last_checkpoint_commit,
    message,
    make_log_record,
)


def get_totals_by_store(snapshot):
    entries = json.loads(snapshot.json() or "[]")
    return {entry["store_id"]: entry["total_sales_price"] for entry in entries}


@pytest.fixture
def job(spark, tmp_path):
    return RunningTotals(spark, tmp_path / "job")


def drain(job, arrivals, **options):
    """Process all available input with a new job instance and return each snapshot's totals."""
    snapshots = []
    RunningTotals(job.spark, job.path).start(
        arrivals.topics,
        handler=lambda snapshot: snapshots.append(get_totals_by_store(snapshot)),
        drain=True,
        **options,
    ).await_termination()
    return snapshots


def test_every_batch_emits_all_known_stores(job, arrivals):
    for offset, value in enumerate([*THREE_SALES, message(3), "{cut off"]):
        arrivals.send(make_log_record(offset, value))

    final = {1: 1100.0, 2: 600.0}
    assert drain(job, arrivals) == [
        {1: 300.0},
        {1: 300.0, 2: 600.0},
        final,
        final,
        final,
    ]
    assert_same_rows(
        job.quarantine().select("msg_offset", "reason"), [(4, "malformed_json")]
    )


def test_counts_records_exactly_once_across_restarts_and_replays(job, arrivals):
    arrivals.send(
        make_log_record(0, THREE_SALES[0]), make_log_record(1, THREE_SALES[1])
    )
    assert drain(job, arrivals) == [{1: 300.0, 2: 600.0}]
    assert drain(job, arrivals) == []

    arrivals.send(make_log_record(2, THREE_SALES[2]), make_log_record(3, None))
    assert drain(job, arrivals) == [{1: 1100.0, 2: 600.0}]

    delete_last_checkpoint_commit(job.path)
    assert drain(job, arrivals) == [{1: 1100.0, 2: 600.0}]
    assert job.quarantine().count() == 1

    arrivals.send(make_log_record(4, message(1, -0.5)))
    assert drain(job, arrivals, strict=True) == [{1: 1099.5, 2: 600.0}]


def test_state_has_one_row_per_store_and_excludes_invalid_records(job, arrivals):
    invalid = [
        make_log_record(offset, f"corrupted {offset}") for offset in range(2, 50)
    ]
    arrivals.send(
        make_log_record(0, message(1, 1.0)),
        make_log_record(1, message(2, 2.0)),
        *invalid,
        invalid[0],
    )

    with temporary_settings(job.spark, {"spark.sql.shuffle.partitions": "11"}):
        running_job = job.start(arrivals.topics, handler=None, drain=True)
    running_job.await_termination()

    state = running_job.query.lastProgress.stateOperators[0]
    assert (state.numRowsTotal, state.numShufflePartitions) == (2, 11)
    assert_same_rows(
        job.quarantine().select("msg_offset"), [(n,) for n in range(2, 50)]
    )


def test_truncate_resets_totals_quarantine_and_offsets(job, arrivals):
    arrivals.send(
        make_log_record(0, message(1, 1.0)),
        make_log_record(1, message(2, 10.0)),
        make_log_record(2, None),
    )
    drain(job, arrivals)
    job.truncate()
    assert job.totals().isEmpty() and job.quarantine().isEmpty()

    arrivals.send(make_log_record(3, message(1, 100.0)))
    assert drain(job, arrivals) == [{1: 1.0, 2: 10.0}, {1: 101.0, 2: 10.0}]
    assert job.quarantine().count() == 1


@pytest.mark.parametrize("stores", [0, 1, 5000])
def test_snapshot_part_files_concatenate_to_one_json_array(spark, stores):
    totals = spark.range(stores).selectExpr(
        "-id AS store_id", "id / 4 AS total_sales_price"
    )
    recorder = SnapshotRecorder()
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        recorder(Snapshot(totals))

    part_files = sorted(Path(urlparse(recorder.document_path).path).glob("*.txt"))
    expected = [
        {"store_id": -n, "total_sales_price": n / 4} for n in reversed(range(stores))
    ]
    text = "".join(file.read_text() for file in part_files)
    assert text == (json.dumps(expected, indent=2) + "\n" if stores else "")
    assert stores < 2 or len(part_files) > 2


def test_default_handler_prints_indented_json_and_skips_empty_snapshots(
    job, arrivals, capsys
):
    arrivals.send(make_log_record(0, message(3)))
    arrivals.send(
        make_log_record(1, message(2, 1.5)), make_log_record(2, message(1, 4.0, -1.0))
    )

    job.start(arrivals.topics, drain=True).await_termination()

    totals = [
        {"store_id": 1, "total_sales_price": 3.0},
        {"store_id": 2, "total_sales_price": 1.5},
    ]
    assert capsys.readouterr().out == json.dumps(totals, indent=2) + "\n"


def test_topic_matching_is_exact_and_case_sensitive(job, arrivals):
    topics = [SALES_TOPIC, WEB_TOPIC, SALES_TOPIC.upper(), f"{SALES_TOPIC}_old"]
    arrivals.send(
        *(
            make_log_record(0, message(1, 2.0**n), topic=name)
            for n, name in enumerate(topics)
        )
    )
    assert drain(job, arrivals, topics=[WEB_TOPIC, SALES_TOPIC]) == [{1: 3.0}]
    with pytest.raises(TypeError, match="list of names"):
        drain(job, arrivals, topics=SALES_TOPIC)


def test_strict_mode_fails_with_partition_and_offset_and_writes_no_totals(
    job, arrivals
):
    arrivals.send(
        make_log_record(4, message(1, 1.0)),
        make_log_record(5, message(1, None), partition=2),
    )
    with pytest.raises(
        StreamingQueryException, match="partition 2, offset 5: missing_total"
    ):
        drain(job, arrivals, strict=True)
    assert job.totals().isEmpty()


def test_live_job_skips_backlog_and_emits_while_idle(job, arrivals):
    snapshots = Queue()
    arrivals.send(make_log_record(0, THREE_SALES[0]))
    with job.start(
        arrivals.topics,
        interval_seconds=0.2,
        handler=lambda snapshot: snapshots.put(get_totals_by_store(snapshot)),
        from_latest=True,
        emit_when_idle=True,
    ) as running_job:
        arrivals.send(make_log_record(1, THREE_SALES[1]))
        running_job.catch_up()
        while not snapshots.get(timeout=60):
            continue
        assert [snapshots.get(timeout=60) for _ in range(3)] == [{2: 600.0}] * 3
        assert not running_job.await_termination(timeout_seconds=0)

    arrivals.send(make_log_record(2, THREE_SALES[2]))
    assert drain(job, arrivals, from_latest=True) == [{1: 800.0, 2: 600.0}]
