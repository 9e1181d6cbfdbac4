"""Streaming jobs that keep their state in tables and update it incrementally with each batch.

These jobs must not drop out-of-order rows. That rules out watermarks, and without them Spark's
state store would grow unbounded. Tables can handle that growth: a batch appends only its changes
and reads only the date partitions relevant to its rows, however far apart those dates are.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from receiptflow.sinks.ledger import ChangeSet, TransactionalStore
from receiptflow.streaming.job import RunningJob, start_foreach_batch
from receiptflow.workspace import cached


class CheckpointMismatchError(RuntimeError):
    """The tables were written using another checkpoint, so resuming would double-count rows."""


def get_unapplied_batch_key(
    store: TransactionalStore, batch_id: int
) -> tuple[str, int] | None:
    """Return the ``(query_id, batch_id)`` commit key, or ``None`` if the batch is already applied.

    Must be called from within a streaming batch.
    """
    query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_query_id, last_batch_id = store.manifest().batch or (query_id, -1)
    if last_query_id != query_id:
        raise CheckpointMismatchError(
            f"restore the checkpoint in {store.path}, or truncate it"
        )
    return (query_id, batch_id) if batch_id > last_batch_id else None


class IncrementalJob(TransactionalStore, ABC):
    """Base class for jobs that apply each batch exactly once. Tables and checkpoint share a path."""

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations. These are planned with the source to allow pruning."""
        return df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate or deduplicate a prepared batch. The result is cached while it is applied."""
        return batch_df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> ChangeSet:
        """Compute the table changes for a batch returned by ``condense``."""

    def once(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the current batch ends. For use within ``changes``."""
        return self._held.enter_context(cached(df))

    def add(self, df: DataFrame) -> None:
        """Apply rows that do not come from the stream, such as a backfill."""
        self.create()
        self._apply(self.prepare(df), None)

    def start(
        self, stream_df: DataFrame, *, interval_seconds: float = 30, drain: bool = False
    ) -> RunningJob:
        """Start or resume the job. With ``drain``, stop after processing all available data."""
        self.create()
        prepared_df = self.prepare(stream_df)
        checkpoint = self.checkpoint()
        return start_foreach_batch(
            prepared_df, self._apply_once, checkpoint, interval_seconds, drain
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, drain=True).await_termination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_key := get_unapplied_batch_key(self, batch_id):
            self._apply(batch_df, batch_key)

    def _apply(self, batch_df: DataFrame, batch_key: Sequence | None) -> None:
        base_manifest = self.manifest()
        with ExitStack() as self._held:
            changes = self.changes(self.once(self.condense(batch_df)))
            self.commit(changes, based_on=base_manifest, batch=batch_key)
