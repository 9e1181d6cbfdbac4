"""Helpers to start, await and stop streaming queries."""

import math
import signal
import time
from collections.abc import Callable
from threading import Event
from typing import Self

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from receiptflow.session import temporary_settings

BatchFunction = Callable[[DataFrame, int], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# A cluster that is still starting reports too few cores.
_MIN_CORES = 8


class RunningJob:
    """A handle to a streaming query, its ``side_queries`` and its periodic reporter.

    They stop and fail together. When used as a context manager, it stops them all on exit.
    """

    def __init__(self, query: StreamingQuery):
        self.query = query
        self.side_queries: list[StreamingQuery] = []
        self._reporter: InheritableThread | None = None
        self._report_failure: Exception | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def report_every(
        self, spark: SparkSession, interval_seconds: float, report: Callable[[], None]
    ) -> None:
        """Call ``report`` at each interval, even when idle, and once more on clean termination.

        Spark runs no batches without new data, so reporting needs its own thread. An exception
        in ``report`` stops the job.
        """

        def run_report_loop() -> None:
            try:
                while not self.query.awaitTermination(interval_seconds):
                    report()
                report()
            except Exception as error:
                if self.query.exception() is None:
                    self._report_failure = error
                self._stop_queries()

        self._reporter = InheritableThread(run_report_loop, session=spark, daemon=True)
        self._reporter.start()

    def catch_up(self) -> None:
        """Block until all available data has been processed."""
        for query in self._queries():
            query.processAllAvailable()

    def await_termination(self, timeout_seconds: float = math.inf) -> bool:
        """Wait for the job to terminate, re-raising any failure. Return ``False`` on timeout."""
        deadline = time.monotonic() + timeout_seconds
        try:
            while not min(query.awaitTermination(0.5) for query in self._queries()):
                if time.monotonic() >= deadline:
                    return False
        except BaseException:
            self.stop()
            raise
        self.stop()
        return True

    def run_until_signalled(self) -> None:
        """Wait for the job to terminate, stopping it cleanly on SIGINT or SIGTERM.

        Must be called from the main thread, as Python only allows setting signal handlers there.
        """
        stop_requested = Event()
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: stop_requested.set())
            for signum in (signal.SIGINT, signal.SIGTERM)
        }
        try:
            while not self.await_termination(timeout_seconds=0):
                if stop_requested.is_set():
                    self.stop()
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)

    def stop(self) -> None:
        """Stop all queries and wait for the final report. A restart replays any unfinished batch."""
        self._stop_queries()
        if self._reporter:
            self._reporter.join()
        error, self._report_failure = self._report_failure, None
        if error:
            raise error

    def _queries(self) -> list[StreamingQuery]:
        return [self.query, *self.side_queries]

    def _stop_queries(self) -> None:
        for query in self._queries():
            query.stop()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: BatchFunction,
    checkpoint: str,
    interval_seconds: float,
    drain: bool,
) -> RunningJob:
    """Start an update-mode query that passes each micro-batch to ``process_batch``.

    Triggers every ``interval_seconds`` or, with ``drain``, processes all available data and stops.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    if drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )
    return RunningJob(writer.foreachBatch(process_batch).start())


def start_stateful_foreach_batch(
    stream_df: DataFrame,
    process_batch: BatchFunction,
    checkpoint: str,
    interval_seconds: float,
    drain: bool,
) -> RunningJob:
    """Run ``start_foreach_batch`` for an aggregation, defaulting to the RocksDB state store.

    Spark fixes the number of state partitions at a query's first start. Each costs a task and a
    file per batch, so there is one per core unless ``spark.sql.shuffle.partitions`` is set.
    """
    spark = stream_df.sparkSession
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    num_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    settings[_SHUFFLE_PARTITIONS_CONF] = spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF, None
    ) or str(num_cores)
    with temporary_settings(spark, settings):
        return start_foreach_batch(
            stream_df, process_batch, checkpoint, interval_seconds, drain
        )
