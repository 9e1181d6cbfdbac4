"""End-to-end CLI tests, from publishing to reporting. File contents are synthetic."""

import json
import os
import signal
import time
from threading import Thread

import pytest

from receiptflow.cli import main
from receiptflow.sinks.archive import ReceiptArchive
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.sources.topics import TopicFolder
from receiptflow.streaming.feed_health import FeedHealth
from tests.made_up import DAY, NOON, THREE_SALES, make_df, message, make_log_record

pytestmark = pytest.mark.usefixtures("spark")

EXPECTED_TOTALS = [
    {"store_id": 1, "total_sales_price": 1100.0},
    {"store_id": 2, "total_sales_price": 600.0},
]


@pytest.fixture
def command(capsys):
    def run(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run


def test_both_totals_jobs_consume_files_published_to_topic(command, tmp_path):
    topic_args = ("--topic-folder", tmp_path / "topic")
    target_args = ("--target", tmp_path / "daily")
    expected_output = json.dumps(EXPECTED_TOTALS, indent=2) + "\n"
    (tmp_path / "sales.json").write_text(f"[{', '.join(THREE_SALES)}]")
    command(
        "publish-files",
        tmp_path / "sales.json",
        "--unpack-to",
        tmp_path / "parts",
        *topic_args,
    )

    assert (
        command(
            "running-totals", *topic_args, "--checkpoint", tmp_path / "all", "--drain"
        )
        == expected_output
    )
    assert command("daily-totals", *topic_args, *target_args, "--drain").endswith(
        expected_output
    )
    assert command("report", *target_args) == expected_output
    assert command("report", *target_args, "--date", "2001-01-01") == ""
    command("upkeep", "truncate", *target_args)
    assert command("report", *target_args) == ""


def test_target_is_reprocessed_exported_and_dropped(spark, command, arrivals, tmp_path):
    topic_args = ("--topic-folder", arrivals.folder)
    target_args = ("--target", tmp_path / "daily")
    arrivals.send(
        make_log_record(0, message(1, 1.0), NOON - DAY),
        make_log_record(1, message(1, 2.0)),
    )
    command("upkeep", "create", *target_args)
    incorrect_deltas_df = make_df(spark, "total_deltas", [(1, 1, NOON.date(), 9.0)])
    DailyTarget(spark, target_args[1]).add_amounts(incorrect_deltas_df)

    command(
        "reprocess", *topic_args, *target_args, "--from-date", NOON.date(), "--drain"
    )
    assert (
        command("export", *target_args, "--to", tmp_path / "export")
        == "exported 2 dates\n"
    )

    exported = spark.read.parquet(f"{tmp_path}/export").collect()
    assert sorted(row.total_sales_price for row in exported) == [1.0, 2.0]
    assert f"{target_args[1]}/totals/commit=" in command("upkeep", "drop", *target_args)


def test_published_demo_receipts_and_drafts_are_all_valid(
    spark, command, awkward_tables, tmp_path
):
    topic_args = ("--topic-folder", tmp_path / "topic")
    command("publish-demo", "--count", 30, *topic_args)
    command(
        "publish-drafts",
        awkward_tables,
        "--quarantine",
        tmp_path / "rejected",
        *topic_args,
    )
    command(
        "archive",
        *topic_args,
        "--target",
        tmp_path / "archive",
        "--fail-on-invalid",
        "--drain",
    )
    command(
        "watch", "feed-health", *topic_args, "--target", tmp_path / "health", "--drain"
    )

    published_count = TopicFolder(f"{tmp_path}/topic").read(spark).count()
    health_rows = FeedHealth(spark, tmp_path / "health").health().collect()
    assert published_count > 30
    assert (
        ReceiptArchive(spark, tmp_path / "archive").receipts().count()
        == published_count
    )
    assert sum(row.message_count for row in health_rows) == published_count


def test_demo_stream_shuts_down_gracefully_on_sigterm(spark, command, tmp_path):
    def terminate_after_two_batches():
        deadline = time.monotonic() + 60
        while (
            len(list(tmp_path.glob("part-00000-*"))) < 2 and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    original_handler = signal.getsignal(signal.SIGTERM)
    Thread(target=terminate_after_two_batches, daemon=True).start()
    command("publish-demo", "--per-second", 100, "--topic-folder", tmp_path)

    assert not spark.streams.active
    assert not TopicFolder(str(tmp_path)).read(spark).isEmpty()
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_target_is_created_and_dropped(spark, command, tmp_path):
    for action, should_exist in [("create", True), ("drop", False)]:
        command("upkeep", action, "--target", tmp_path)
        assert DailyTarget(spark, tmp_path).exists() == should_exist


def test_plans_are_listed_and_run_by_name(spark, command, awkward_tables, tmp_path):
    assert "\noffset_gaps: The runs of offsets that are missing" in command("plans")
    assert "lost records" in command("plans", "offset_gaps")
    command("run", "offset_gaps", awkward_tables, "--output", tmp_path / "gaps")
    assert spark.read.parquet(f"{tmp_path}/gaps").count() == 3
