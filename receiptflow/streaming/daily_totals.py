"""The daily job: exactly-once totals per store and date, with periodic current-day reports."""

from datetime import date

from receiptflow.functions.decoders import Decoder, strict_json
from receiptflow.schemas import SALES_TOPIC
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.sinks.snapshots import SnapshotHandler, Snapshot, print_snapshot
from receiptflow.sources.topics import Topics, TopicSource
from receiptflow.streaming.delivery import start_consumer
from receiptflow.streaming.job import RunningJob


def start_daily_totals(
    source: TopicSource,
    target: DailyTarget,
    topics: Topics = (SALES_TOPIC,),
    *,
    interval_seconds: float = 5,
    handler: SnapshotHandler | None = print_snapshot,
    decoder: Decoder = strict_json,
    strict: bool = False,
    checkpoint: str | None = None,
    drain: bool = False,
) -> RunningJob:
    """Create the target if it does not exist and start consuming from its stored offsets.

    ``handler`` is called with today's committed totals before the stream starts, at every
    interval, and once more when the job ends. Invalid messages are quarantined, or fail the job
    if ``strict`` is set. With ``drain``, the job stops once it has caught up.
    """

    def emit_report() -> None:
        handler(Snapshot(target.report()))

    target.create()
    if handler:
        emit_report()
    job = start_consumer(
        source,
        target,
        topics,
        decoder=decoder,
        strict=strict,
        checkpoint=checkpoint,
        interval_seconds=interval_seconds,
        drain=drain,
    )
    if handler:
        job.report_every(target.spark, interval_seconds, emit_report)
    return job


def reprocess_daily_totals(
    source: TopicSource,
    target: DailyTarget,
    from_date: date,
    topics: Topics = (SALES_TOPIC,),
    **options,
) -> RunningJob:
    """Delete a stopped job's totals on or after ``from_date`` and restart it to recompute them.

    ``topics`` must include all the target's source topics. ``options`` are passed to
    ``start_daily_totals`` and may include the job's usual checkpoint.
    """
    target.rewind_to(from_date, source.read(target.spark, topics))
    return start_daily_totals(source, target, topics, **options)
