"""The running-totals job: each store's all-time sales, kept in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.decoders import Decoder, strict_json
from receiptflow.operators.messages import (
    decode_messages,
    fail_on_invalid,
    rejected_messages,
)
from receiptflow.operators.totals import total
from receiptflow.schemas import QUARANTINE_SCHEMA, SALES_TOPIC
from receiptflow.sinks.ledger import (
    ChangeSet,
    TransactionalStore,
    TableSpec,
    replacing_upsert_table,
)
from receiptflow.sinks.snapshots import SnapshotHandler, Snapshot, print_snapshot
from receiptflow.sources.topics import Topics, TopicSource
from receiptflow.streaming.incremental import IncrementalJob, get_unapplied_batch_key
from receiptflow.streaming.job import RunningJob, start_stateful_foreach_batch


class _QuarantineJob(IncrementalJob):
    """A stateless quarantine query, so that a faulty producer cannot fill the state store."""

    tables = {"quarantine": TableSpec(QUARANTINE_SCHEMA)}

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        return ChangeSet(append={"quarantine": batch_df} if batch_df.count() else {})


class RunningTotals(TransactionalStore):
    """Sum sales per store, keeping state, offsets, totals and quarantine under ``checkpoint``.

    Redeliveries are not deduplicated and state never expires. A store appears once it has sent a
    receipt with at least one item. With ``by_topic``, totals are also grouped by topic.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, *, by_topic: bool = False):
        super().__init__(spark, checkpoint)
        self._keys = ["topic", "store_id"] if by_topic else ["store_id"]
        key_schema = "topic string, store_id bigint" if by_topic else "store_id bigint"
        totals_schema = f"{key_schema}, total_sales_price double, batch_id bigint"
        self.tables = {
            "totals": replacing_upsert_table(
                totals_schema, self._keys, newest_by="batch_id"
            )
        }

    def start(
        self,
        source: TopicSource,
        topics: Topics = (SALES_TOPIC,),
        *,
        from_latest: bool = False,
        **options,
    ) -> RunningJob:
        """Start the job on ``topics``, or resume it from its checkpoint.

        ``from_latest`` skips the backlog on the first run. ``options`` are passed to ``start_on``.
        """
        if from_latest:
            self.create()
            stream_df = source.stream_from_latest(self.spark, topics, self.checkpoint())
        else:
            stream_df = source.stream(self.spark, topics)
        return self.start_on(stream_df, **options)

    def start_on(
        self,
        stream_df: DataFrame,
        *,
        interval_seconds: float = 30,
        handler: SnapshotHandler | None = print_snapshot,
        decoder: Decoder = strict_json,
        strict: bool = False,
        emit_when_idle: bool = False,
        drain: bool = False,
    ) -> RunningJob:
        """Start or resume the job on any stream of topic records.

        ``handler`` receives a snapshot of all store totals after every batch or, with
        ``emit_when_idle``, at every interval even without new data. Invalid messages are
        quarantined; with ``strict`` they fail the job instead. With ``drain`` the job stops after
        processing all available data.
        """

        def emit_snapshot() -> None:
            if handler:
                handler(Snapshot(self.totals()))

        def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
            # Write replayed batches too, as Spark only saves state when the batch is evaluated.
            updates_df = batch_df.withColumn("batch_id", F.lit(batch_id))
            self.commit(
                ChangeSet(append={"totals": updates_df}),
                batch=get_unapplied_batch_key(self, batch_id),
            )
            if not emit_when_idle:
                emit_snapshot()

        self.create()
        messages_df = decode_messages(stream_df, decoder)
        sales_df = (fail_on_invalid(messages_df) if strict else messages_df).filter(
            "has_items"
        )
        totals_df = sales_df.groupBy(*self._keys).agg(total())
        job = start_stateful_foreach_batch(
            totals_df, upsert_totals, self.checkpoint(), interval_seconds, drain
        )
        try:
            trigger_options = {"interval_seconds": interval_seconds, "drain": drain}
            quarantine_job = self._rejects().start(
                rejected_messages(messages_df), **trigger_options
            )
            job.side_queries.append(quarantine_job.query)
        except BaseException:
            job.stop()
            raise
        if emit_when_idle:
            job.report_every(self.spark, interval_seconds, emit_snapshot)
        return job

    def totals(self) -> DataFrame:
        """Return the totals for all stores as of the latest batch."""
        return self.read("totals").drop("batch_id")

    def quarantine(self) -> DataFrame:
        """Return invalid records with rejection reasons, deduplicated only within each batch."""
        return self._rejects().read("quarantine")

    def _rejects(self) -> _QuarantineJob:
        quarantine_job = _QuarantineJob(
            self.spark, self.checkpoint(f"{self.path}/rejects")
        )
        quarantine_job.create()
        return quarantine_job
