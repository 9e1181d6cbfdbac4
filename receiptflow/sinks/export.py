"""Export the daily totals as plain date-partitioned Parquet for external tools."""

import json
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from receiptflow.filesystem import FileSystem
from receiptflow.sinks.daily_target import DailyTarget

# Dates written by this process, per export folder. Other partitions are never deleted.
_exported_dates_by_folder: dict[str, set[str]] = defaultdict(set)


class StaleExportError(RuntimeError):
    """Partitions exported by a previous run are stale. Nothing was written."""


def export_totals(target: DailyTarget, folder: str) -> list[date]:
    """Sync the ``<folder>/sale_date=<date>`` partitions with the target; return the dates written.

    Partitions changed since the last export are overwritten, those no longer in the target are
    deleted, and all other files are left untouched. A process only replaces partitions it wrote.
    Stale partitions from a previous run raise ``StaleExportError``, which lists the folders to
    delete manually.
    """
    folder = str(folder).rstrip("/")
    fs = FileSystem(target.spark, folder)
    totals = target.read("totals")
    version_rows = totals.groupBy("sale_date").agg(F.max("version")).collect()
    target_versions = {
        str(day): f"{version} of {target.path}" for day, version in version_rows
    }

    last_export_path = fs.last_match(f"{folder}/_exports/*.json")
    last_export = (
        json.loads(fs.read_text(last_export_path))
        if last_export_path
        else {"number": 0, "dates": {}}
    )
    split_names = (name.partition("=") for name in fs.names_in(folder))
    exported_versions = {
        day: last_export["dates"].get(day, "")
        for key, _, day in split_names
        if key == "sale_date"
    }
    stale_dates = {
        day
        for day, version in exported_versions.items()
        if version != target_versions.get(day)
    }
    if unowned_dates := sorted(stale_dates - _exported_dates_by_folder[folder]):
        stale_folders = " ".join(f"{folder}/sale_date={day}" for day in unowned_dates)
        raise StaleExportError(
            f"delete these outdated folders and export again: {stale_folders}"
        )

    pending_dates = sorted(
        day
        for day, version in target_versions.items()
        if version != exported_versions.get(day)
    )
    dates = [date.fromisoformat(day) for day in pending_dates]
    fs.make_folder(folder)
    _exported_dates_by_folder[folder].update(pending_dates)
    if pending_dates:
        rows = totals.drop("version").filter(F.col("sale_date").isin(dates))
        writer = rows.hint("rebalance", "sale_date").write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(folder, mode="overwrite", partitionBy="sale_date")
        metadata = {"number": last_export["number"] + 1, "dates": target_versions}
        fs.publish_text(
            f"{folder}/_exports/{metadata['number']:012d}.json", json.dumps(metadata)
        )
    for day in stale_dates - target_versions.keys():
        fs.remove(f"{folder}/sale_date={day}")
    return dates
