"""Streaming jobs for the three delivery guarantees, which differ in when offsets are committed.

* At least once: after the output is written. A failure in between redelivers the batch.
* At most once: before the output is written. A failure in between loses the batch.
* Exactly once: atomically with the output.

``log`` is a stream of topic records. Without a ``checkpoint``, a stream is read from its configured
starting offsets and Spark checkpoints to a new directory in shared scratch storage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from receiptflow.filesystem import FileSystem
from receiptflow.functions.decoders import Decoder, strict_json
from receiptflow.operators.messages import decode_messages, is_valid
from receiptflow.schemas import POSITION_KEY, SALES_TOPIC
from receiptflow.sinks.consumer_target import ConsumerTarget
from receiptflow.sources.topics import Topics, TopicSource
from receiptflow.streaming.job import RunningJob, start_foreach_batch
from receiptflow.workspace import new_scratch_path


class DeliveredSales:
    """An append-only table with one row for each delivery of a valid message."""

    schema = "topic string, partition_id bigint, msg_offset bigint, store_id bigint, amount double"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        FileSystem(spark, self.path).make_folder(self.path)

    def append(self, sales_df: DataFrame) -> None:
        sales_df.select(*POSITION_KEY, "store_id", "amount").write.mode(
            "append"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def start_at_least_once(
    log: DataFrame,
    deliver: Callable[[DataFrame], None],
    *,
    checkpoint: str | None = None,
    interval_seconds: float = 5,
    drain: bool = False,
) -> RunningJob:
    """Pass each batch's valid messages to ``deliver``; Spark commits the offsets afterwards."""
    sales_df = (
        decode_messages(log)
        .filter(is_valid())
        .select(*POSITION_KEY, "store_id", "amount")
    )
    return _start_job(sales_df, deliver, checkpoint, interval_seconds, drain)


def start_at_most_once(
    log: DataFrame,
    offset_store: ConsumerTarget,
    deliver: Callable[[DataFrame], None],
    *,
    in_order: bool = False,
    checkpoint: str | None = None,
    interval_seconds: float = 5,
    drain: bool = False,
) -> RunningJob:
    """Commit each batch's offsets to ``offset_store`` before passing the batch to ``deliver``.

    A batch whose delivery fails is treated as consumed and is never retried. If ``deliver`` has
    side effects outside Spark's file commits, also set ``spark.task.maxFailures`` to 1 and leave
    ``spark.speculation`` disabled so that no task runs twice.
    """

    def commit_then_deliver(batch_df: DataFrame) -> None:
        offset_store.consume(batch_df, in_order=in_order, after_commit=deliver)

    return _start_job(
        log,
        commit_then_deliver,
        _resolve_checkpoint_path(offset_store, checkpoint),
        interval_seconds,
        drain,
    )


def start_exactly_once(
    log: DataFrame,
    target: ConsumerTarget,
    *,
    in_order: bool = False,
    decoder: Decoder = strict_json,
    strict: bool = False,
    after_commit: Callable[[DataFrame], None] | None = None,
    checkpoint: str | None = None,
    interval_seconds: float = 5,
    drain: bool = False,
) -> RunningJob:
    """Apply each message to ``target`` exactly once, despite replays, restarts or checkpoint loss.

    Deduplication relies only on the target's state. The checkpoint just avoids rereading old
    records, and a new one is used after the target is truncated or its offsets are replaced.
    """

    def consume_batch(batch_df: DataFrame) -> None:
        target.consume(
            batch_df,
            in_order=in_order,
            decoder=decoder,
            strict=strict,
            after_commit=after_commit,
        )

    return _start_job(
        log,
        consume_batch,
        _resolve_checkpoint_path(target, checkpoint),
        interval_seconds,
        drain,
    )


def start_consumer(
    source: TopicSource, target: ConsumerTarget, topics: Topics, **options
) -> RunningJob:
    """Create ``target`` if needed and start an exactly-once consumer from its stored offsets.

    ``options`` are forwarded to ``start_exactly_once``.
    """
    target.create()
    log = source.resume(target.spark, topics, target.resume_offsets())
    return start_exactly_once(log, target, in_order=source.in_order, **options)


def start_publisher(
    messages_df: DataFrame,
    destination: TopicSource,
    topic: str = SALES_TOPIC,
    *,
    checkpoint: str | None = None,
    interval_seconds: float = 1,
) -> RunningJob:
    """Publish a stream's ``message`` string column to ``topic``. Replayed batches are resent."""
    publish_batch = partial(destination.publish, topic=topic)
    return _start_job(
        messages_df, publish_batch, checkpoint, interval_seconds, drain=False
    )


def _resolve_checkpoint_path(
    target: ConsumerTarget, checkpoint: str | None
) -> str | None:
    """Create the target if needed and return its current directory under ``checkpoint``, if set."""
    target.create()
    return checkpoint and target.checkpoint(checkpoint)


def _start_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str | None,
    interval_seconds: float,
    drain: bool,
) -> RunningJob:
    checkpoint = checkpoint or new_scratch_path(stream_df.sparkSession, "progress")
    return start_foreach_batch(
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        checkpoint,
        interval_seconds,
        drain,
    )
