"""Atomic commits across multiple Parquet tables.

Exactly-once totals require sums and offsets to become visible atomically, but plain Parquet has
no transactions. Each commit therefore writes new folders, then publishes a small manifest that
lists the folders of each table. Nothing is overwritten: a failed commit leaves the tables
unchanged, and a commit based on a stale version is rejected (optimistic concurrency control).
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from receiptflow.filesystem import FileSystem
from receiptflow.workspace import run_concurrently


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the function that merges rows appended by different commits.

    ``merge`` must be associative, and the rows of a single commit must already be merged. If
    ``by_date`` is set, the table is partitioned by that column and rows never merge across dates.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    by_date: str | None = None


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column. A sum is null if all its inputs are null."""
    return rows.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in rows.columns if c not in keys)
    )


def additive_upsert_table(
    schema: str, keys: Sequence[str], by_date: str | None = None
) -> TableSpec:
    """Define a table where appends are additive upserts: values are summed per key."""
    return TableSpec(schema, partial(add_up, keys=keys), by_date)


def replacing_upsert_table(
    schema: str, keys: Sequence[str], newest_by: str
) -> TableSpec:
    """Define a table where appends are upserts that keep the row with the highest ``newest_by``."""

    def get_latest_per_key(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, newest_by).alias(name) for name in value_columns)
        )

    return TableSpec(schema, get_latest_per_key)


@dataclass(frozen=True)
class ChangeSet:
    """The changes in one commit, keyed by table name.

    ``delete`` holds SQL predicates, which do not apply to rows appended by the same commit.
    Set ``rewinds`` when input must be read again; this invalidates the job's checkpoint.
    """

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    delete: Mapping[str, str] = field(default_factory=dict)
    rewinds: bool = False


class TablePart(NamedTuple):
    """One data folder of a table, its commit count, and the delete predicates added later."""

    folder: str
    commits: int = 1
    deleted: Sequence[str] = ()


class Manifest(NamedTuple):
    """One version of the tables, and the last streaming batch applied to them.

    ``generation`` changes whenever the tables are truncated or rewound.
    """

    version: int = 0
    parts: Mapping[str, list[TablePart]] | None = None
    batch: Sequence | None = None
    generation: str = ""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of this commit's changes are visible."""


class TransactionalStore:
    """Transactional storage for one job's ``tables`` under ``path``."""

    tables: Mapping[str, TableSpec] = {}
    # Number of folders with equal commit counts to compact into one. This keeps the folder count
    # low, and the cost of a commit scales with the batch size rather than the table size.
    compact_after = 16
    # For tables without a merge function, compaction gains nothing once a folder holds this many
    # commits.
    full_folder = 4096
    # Number of commits to retain a superseded folder for, as readers may still be using it.
    retained_versions = 100

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        # Paths written by this instance, mapped to the last version that needs them.
        # No other paths are ever deleted.
        self._own_paths: dict[str, int] = {}

    def manifest(self) -> Manifest:
        """Return the latest committed manifest."""
        latest_path = self._files.last_match(f"{self.path}/_manifests/*.json")
        if latest_path is None:
            return Manifest()
        metadata = json.loads(self._files.read_text(latest_path))
        if metadata["parts"] and metadata["schemas"] != self._schemas():
            raise ValueError(f"{self.path} holds the tables of another kind of job")
        parts = metadata["parts"] and {
            name: [TablePart(*part) for part in table_parts]
            for name, table_parts in metadata["parts"].items()
        }
        return Manifest(
            metadata["version"],
            parts,
            metadata["batch"],
            metadata.get("generation", ""),
        )

    def exists(self) -> bool:
        return self.manifest().parts is not None

    def create(self) -> None:
        """Create empty tables if they do not exist."""
        if not self.exists():
            self.truncate()

    def truncate(self) -> None:
        """Truncate all tables atomically. The job's next run starts from scratch."""
        empty_parts = {name: [] for name in self.tables}
        self._publish(
            Manifest(self.manifest().version + 1, empty_parts, None, uuid.uuid4().hex)
        )

    def checkpoint(self, root: str | None = None) -> str:
        """Return the Spark checkpoint location for the current generation of the tables.

        Each generation has its own folder, so a stale checkpoint cannot override the table state.
        """
        root = str(root or f"{self.path}/_progress").rstrip("/")
        return f"{root}/{self._existing().generation}"

    def drop(self) -> None:
        """Drop the tables and delete the data written by this instance.

        Data from previous runs is left in place and reported by ``leftovers``.
        """
        tombstone = Manifest(self.manifest().version + 1)
        self._publish(tombstone)
        self._remove_own_paths(unused_since=tombstone.version)

    def leftovers(self) -> list[str]:
        """List orphaned data folders. They are safe to delete once no job or reader is running."""
        parts = self.manifest().parts or {}
        return [
            f"{self.path}/{name}/{folder}"
            for name in self.tables
            for folder in self._files.names_in(f"{self.path}/{name}")
            if all(folder != part.folder for part in parts.get(name, ()))
        ]

    def read(self, name: str, dates: Collection[date] | None = None) -> DataFrame:
        """Read a table at its current version. Later commits do not affect the result.

        For a date-partitioned table, pass ``dates`` to list and read only those partitions.
        """
        rows = self._read_parts(name, self._existing().parts[name], dates)
        return (
            rows
            if dates is None
            else rows.filter(F.col(self.tables[name].by_date).isin(*dates))
        )

    def has_data(self, name: str) -> bool:
        """Return whether anything was written to a table, without running a Spark job."""
        return bool(self._existing().parts[name])

    def commit(
        self,
        changes: ChangeSet,
        based_on: Manifest | None = None,
        batch: Sequence | None = None,
    ) -> None:
        """Apply ``changes`` atomically, provided that ``based_on`` is still the latest version."""
        base = based_on or self._existing()
        parts = {**base.parts, **{name: [] for name in changes.replace}}
        for name, predicate in changes.delete.items():
            parts[name] = [
                part._replace(deleted=[*part.deleted, predicate])
                for part in parts[name]
            ]
        for name, folder in self._write(
            {**changes.append, **changes.replace}, base
        ).items():
            parts[name] = [*parts[name], TablePart(folder)]
        parts = self._compact(parts, base)
        generation = uuid.uuid4().hex if changes.rewinds else base.generation
        self._publish(
            Manifest(base.version + 1, parts, batch or base.batch, generation)
        )

    def _schemas(self) -> dict[str, str]:
        return {
            name: " ".join(table.schema.split())
            + (f" by {table.by_date}" if table.by_date else "")
            for name, table in self.tables.items()
        }

    def _existing(self) -> Manifest:
        manifest = self.manifest()
        if manifest.parts is None:
            raise FileNotFoundError(f"no tables at {self.path}")
        return manifest

    def _read_parts(
        self,
        name: str,
        parts: Sequence[TablePart],
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        table = self.tables[name]
        root = f"{self.path}/{name}"
        schema = StructType.fromDDL(table.schema)
        reader = self.spark.read.schema(schema).option("basePath", root)
        part_dfs = []
        for delete_predicates, part_group in groupby(
            parts, lambda part: tuple(part.deleted)
        ):
            paths = [f"{root}/{part.folder}" for part in part_group]
            if dates is not None:
                partition_paths = (
                    f"{path}/{table.by_date}={day}" for path in paths for day in dates
                )
                paths = list(filter(self._files.exists, partition_paths))
            if paths:
                not_deleted = " AND ".join(
                    f"({predicate}) IS NOT TRUE" for predicate in delete_predicates
                )
                part_dfs.append(
                    reader.parquet(*paths)
                    .filter(not_deleted or "true")
                    .select(schema.names)
                )
        if not part_dfs:
            null_array = F.lit(None).cast(f"array<struct<{table.schema}>>")
            return self.spark.range(0).select(F.inline(null_array)).limit(0)
        rows = reduce(DataFrame.unionByName, part_dfs)
        return (
            table.merge(rows).select(schema.names)
            if table.merge and len(parts) > 1
            else rows
        )

    def _write(
        self, dfs_by_table: Mapping[str, DataFrame], base: Manifest
    ) -> dict[str, str]:
        folder = f"commit={base.version + 1}_{uuid.uuid4().hex}"

        def write_table(name: str) -> None:
            table = self.tables[name]
            path = f"{self.path}/{name}/{folder}"
            schema = StructType.fromDDL(table.schema)
            rows = dfs_by_table[name].select(schema.names).to(schema)
            if partition_column := table.by_date:
                # Sort by the first column so that filters on it can skip most of a large partition.
                rows = rows.hint("rebalance", partition_column).sortWithinPartitions(
                    partition_column, schema.names[0]
                )
            rows.write.parquet(path, partitionBy=partition_column)
            self._own_paths[path] = base.version

        run_concurrently(
            self.spark, *(partial(write_table, name) for name in dfs_by_table)
        )
        return dict.fromkeys(dfs_by_table, folder)

    def _compact(
        self, parts: dict[str, list[TablePart]], base: Manifest
    ) -> dict[str, list[TablePart]]:
        threshold = self.compact_after

        def needs_compaction(name: str, table_parts: list[TablePart]) -> bool:
            if (
                len(table_parts) < threshold
                or table_parts[-threshold].commits != table_parts[-1].commits
            ):
                return False
            return (
                bool(self.tables[name].merge)
                or table_parts[-1].commits < self.full_folder
            )

        while tables_to_compact := [
            name
            for name, table_parts in parts.items()
            if needs_compaction(name, table_parts)
        ]:
            compacted_dfs = {
                name: self._read_parts(name, parts[name][-threshold:])
                for name in tables_to_compact
            }
            for name, folder in self._write(compacted_dfs, base).items():
                compacted_part = TablePart(folder, parts[name][-1].commits * threshold)
                parts = {**parts, name: [*parts[name][:-threshold], compacted_part]}
        return parts

    def _publish(self, manifest: Manifest) -> None:
        path = f"{self.path}/_manifests/{manifest.version:012d}.json"
        manifest_json = json.dumps({**manifest._asdict(), "schemas": self._schemas()})
        if self.manifest().version >= manifest.version or not self._files.publish_text(
            path, manifest_json
        ):
            raise ConcurrentCommitError(f"another writer is using {self.path}")
        self._own_paths[path] = manifest.version
        for name, parts in (manifest.parts or {}).items():
            referenced_paths = {f"{self.path}/{name}/{part.folder}" for part in parts}
            self._own_paths.update(
                dict.fromkeys(
                    referenced_paths & self._own_paths.keys(), manifest.version
                )
            )
        self._remove_own_paths(unused_since=manifest.version - self.retained_versions)

    def _remove_own_paths(self, unused_since: int) -> None:
        for path, last_used_version in list(self._own_paths.items()):
            if last_used_version < unused_since:
                self._files.remove(path)
                del self._own_paths[path]
