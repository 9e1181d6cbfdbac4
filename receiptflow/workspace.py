"""Helpers for intermediate results, using shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from receiptflow.session import temporary_settings

# Without this, even a tiny cached batch keeps all shuffle partitions, costing a task each per use.
_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then uses the temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/receiptflow/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This computes the rows once, truncates their lineage and gives the planner their actual size.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, level: StorageLevel | None = None) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    with temporary_settings(rows.sparkSession, _COALESCE_PARTITIONS_SETTINGS):
        if level is None:
            rows.persist()
        else:
            rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
