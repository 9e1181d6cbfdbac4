"""Tests for exporting daily totals as plain Parquet that can be read without this library."""

import duckdb
import pytest

from receiptflow.sinks import export
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.sinks.export import StaleExportError, export_totals
from tests.compare import assert_same_rows
from tests.made_up import DAY, NOON, make_df

TODAY = NOON.date()


@pytest.fixture
def target(spark, tmp_path):
    target = DailyTarget(spark, tmp_path / "target")
    seed_rows = [(1, TODAY, 1.0), (2, TODAY, None), (1, TODAY - DAY, 5.0)]
    target.seed(make_df(spark, "store_day_totals", seed_rows))
    assert export_totals(target, tmp_path / "export") == [TODAY - DAY, TODAY]
    return target


def add(target, sale_date, amount):
    target.add_amounts(
        make_df(target.spark, "total_deltas", [(1, 1, sale_date, amount)])
    )


def get_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*")}


def test_export_rewrites_only_updated_partitions_even_after_compaction(
    spark, target, tmp_path
):
    export_dir, target.compact_after = tmp_path / "export", 2
    partition_mtimes = get_file_mtimes(export_dir / f"sale_date={TODAY - DAY}")
    add(target, TODAY, 0.0)
    add(target, TODAY + DAY, -2.0)

    assert export_totals(target, export_dir) == [TODAY, TODAY + DAY]
    assert get_file_mtimes(export_dir / f"sale_date={TODAY - DAY}") == partition_mtimes
    totals_df = target.totals()
    assert_same_rows(
        totals_df, spark.read.parquet(str(export_dir)).select(totals_df.columns)
    )
    duckdb_result = duckdb.sql(
        f"SELECT {', '.join(totals_df.columns)} FROM '{export_dir}/**/*.parquet'"
    )
    assert_same_rows(totals_df, duckdb_result.fetchall())

    export_mtimes = get_file_mtimes(export_dir)
    assert export_totals(target, export_dir) == []
    assert get_file_mtimes(export_dir) == export_mtimes


def test_export_drops_partitions_deleted_from_target(target, tmp_path):
    target.truncate()
    add(target, TODAY, 7.0)
    assert export_totals(target, tmp_path / "export") == [TODAY]
    assert [path.name for path in tmp_path.glob("export/sale*")] == [
        f"sale_date={TODAY}"
    ]


def test_new_run_adds_partitions_but_never_deletes_files_from_previous_run(
    target, tmp_path
):
    export_dir = tmp_path / "export"
    export._exported_dates_by_folder.clear()
    add(target, TODAY + DAY, 1.0)
    assert export_totals(target, export_dir) == [TODAY + DAY]

    add(target, TODAY, 1.0)
    export_mtimes = get_file_mtimes(export_dir)
    with pytest.raises(StaleExportError, match=f"sale_date={TODAY}$"):
        export_totals(target, export_dir)
    assert get_file_mtimes(export_dir) == export_mtimes
