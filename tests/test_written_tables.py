"""Tests for the files and tables that plans write in addition to the rows they return."""

from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from receiptflow.plans import daily_totals, receipts, recorded_batches
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.sources.tables import read_table
from tests.compare import collect_rows


def get_input_file_paths(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_transaction_rows_are_contiguous_and_sorted_by_store_id(spark, folder):
    upserts = recorded_batches.ordered_partition_upserts(spark, folder)
    columns = ["batch_time", "topic", "partition_id", "store_id"]
    seen_keys = set()
    for file in get_input_file_paths(upserts):
        rows = collect_rows(pq.read_table(file, columns=columns))
        for transaction_key, transaction_rows in groupby(rows, lambda row: row[:3]):
            store_ids = [row[3] for row in transaction_rows]
            assert store_ids == sorted(store_ids)
            assert transaction_key not in seen_keys
            seen_keys.add(transaction_key)
    assert seen_keys


def test_validation_writes_each_receipt_to_exactly_one_partition(
    spark, awkward_tables, tmp_path
):
    receipts.validate_receipts(spark, awkward_tables, f"{tmp_path}/checked")

    accepted = spark.read.parquet(f"{tmp_path}/checked/accepted=true")
    rejected = spark.read.parquet(f"{tmp_path}/checked/accepted=false")
    source = read_table(spark, awkward_tables, "receipts")
    assert accepted.filter("size(reasons) > 0").isEmpty()
    assert rejected.filter("size(reasons) = 0").isEmpty()
    assert accepted.count() + rejected.count() == source.count()
    assert source.exceptAll(accepted.union(rejected).drop("reasons")).isEmpty()


def test_backfill_quarantines_invalid_receipts(spark, awkward_tables):
    totals = daily_totals.backfill_daily_totals(spark, awkward_tables)
    rejected = (
        DailyTarget(spark, get_input_file_paths(totals)[0].parents[3])
        .backfill_quarantine()
        .collect()
    )
    assert sorted(row.reasons[-1] for row in rejected) == [
        "bad_items",
        "missing_items",
        "missing_store_id",
        "missing_total_price_paid",
        "non_finite_price",
        "non_finite_price",
    ]
