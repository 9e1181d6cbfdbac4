"""Run the receipt jobs from a shell or with spark-submit."""

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from receiptflow.functions.decoders import lenient_json, strict_json
from receiptflow.operators.receipts import with_json_message
from receiptflow.plans.catalog import discover_plans
from receiptflow.plans.publishing import publish_receipts
from receiptflow.schemas import SALES_TOPIC
from receiptflow.session import build_session
from receiptflow.sinks.archive import ReceiptArchive
from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.sinks.export import export_totals
from receiptflow.sinks.snapshots import Snapshot, print_snapshot
from receiptflow.sources.files import read_file_folder, unpack_messages
from receiptflow.sources.synthetic import DemoChainConfig
from receiptflow.sources.topics import KafkaTopics, TopicFolder, TopicSource
from receiptflow.streaming.daily_totals import (
    reprocess_daily_totals,
    start_daily_totals,
)
from receiptflow.streaming.delivery import start_consumer, start_publisher
from receiptflow.streaming.feed_health import FeedHealth
from receiptflow.streaming.running_totals import RunningTotals
from receiptflow.streaming.silences import StoreSilences
from receiptflow.streaming.store_activity import StoreActivity
from receiptflow.streaming.windows import HourlySales, SlidingSales

DECODERS = {"strict": strict_json, "lenient": lenient_json}
VIEWS = {
    "feed-health": FeedHealth,
    "hourly-sales": HourlySales,
    "sliding-sales": SlidingSales,
    "store-activity": StoreActivity,
    "store-silences": StoreSilences,
}
MAINTENANCE_ACTIONS = {
    "create": DailyTarget.create,
    "truncate": DailyTarget.truncate,
    "drop": DailyTarget.drop,
    "recover": lambda daily: daily.recover(lenient_json),
    "leftovers": lambda daily: None,
}


def running_totals(options: Namespace) -> None:
    """Keep each store's all-time total, and print all stores after every batch."""
    job = RunningTotals(build_session(), options.checkpoint, by_topic=options.by_topic)
    job.start(
        _build_topic_source(options),
        options.topics,
        from_latest=options.from_latest,
        emit_when_idle=options.emit_when_idle,
        **_trigger_kwargs(options),
        **_decoder_kwargs(options),
    ).run_until_signalled()


def daily_totals(options: Namespace) -> None:
    """Add each receipt exactly once to its store's daily total, and print today's totals."""
    target = DailyTarget(
        build_session(),
        options.target,
        zone=options.zone,
        by_batch_time=options.by_batch_time,
    )
    start_daily_totals(
        _build_topic_source(options),
        target,
        options.topics,
        checkpoint=options.checkpoint,
        **_trigger_kwargs(options),
        **_decoder_kwargs(options),
    ).run_until_signalled()


def reprocess(options: Namespace) -> None:
    """Discard the stopped daily job's totals from a date on, and run it to recount them."""
    reprocess_daily_totals(
        _build_topic_source(options),
        DailyTarget(build_session(), options.target, zone=options.zone),
        options.from_date,
        options.topics,
        checkpoint=options.checkpoint,
        **_trigger_kwargs(options),
        **_decoder_kwargs(options),
    ).run_until_signalled()


def archive(options: Namespace) -> None:
    """Copy the topics into a typed receipt table laid out by date, each message exactly once."""
    start_consumer(
        _build_topic_source(options),
        ReceiptArchive(build_session(), options.target),
        options.topics,
        checkpoint=options.checkpoint,
        **_trigger_kwargs(options),
        **_decoder_kwargs(options),
    ).run_until_signalled()


def watch(options: Namespace) -> None:
    """Keep one live view of the topics up to date in its own tables."""
    spark = build_session()
    log = _build_topic_source(options).stream(spark, options.topics)
    VIEWS[options.view](spark, options.target).start(
        log, **_trigger_kwargs(options)
    ).run_until_signalled()


def report(options: Namespace) -> None:
    """Print one date's committed totals from the daily job's target."""
    target = DailyTarget(build_session(), options.target, zone=options.zone)
    print_snapshot(Snapshot(target.report(options.date)))


def upkeep(options: Namespace) -> None:
    """Create, empty or drop the daily tables, recover quarantined sales, or list unused folders."""
    target = DailyTarget(build_session(), options.target, zone=options.zone)
    MAINTENANCE_ACTIONS[options.action](target)
    if options.action in ("drop", "leftovers"):
        print(*target.leftovers(), sep="\n")


def export(options: Namespace) -> None:
    """Write the daily totals as plain Parquet by date, once or again and again."""
    target = DailyTarget(build_session(), options.target)
    while True:
        print(f"exported {len(export_totals(target, options.to))} dates", flush=True)
        if options.every is None:
            return
        time.sleep(options.every)


def publish_drafts(options: Namespace) -> None:
    """Check, number and publish the entered receipts in a folder of tables."""
    publish_receipts(
        build_session(),
        options.tables,
        _build_topic_source(options),
        options.topic,
        options.quarantine,
    )


def publish_files(options: Namespace) -> None:
    """Publish each element of the JSON array files in a folder as one message."""
    files = unpack_messages(
        read_file_folder(build_session(), options.files), options.unpack_to
    )
    _build_topic_source(options).publish(files.elements, options.topic)


def publish_demo(options: Namespace) -> None:
    """Publish made-up receipts to try the jobs out: a given number, or a steady stream."""
    spark = build_session()
    chain = DemoChainConfig(seed=options.seed)
    if options.count is None:
        messages = with_json_message(chain.stream(spark, options.per_second))
        start_publisher(
            messages, _build_topic_source(options), options.topic
        ).run_until_signalled()
    else:
        _build_topic_source(options).publish(
            with_json_message(chain.receipts(spark, options.count)), options.topic
        )


def run(options: Namespace) -> None:
    """Run a ready-made plan over a folder of tables, and write its result or show its start."""
    result = discover_plans()[options.plan](build_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def plans(options: Namespace) -> None:
    """List the ready-made plans, or describe one."""
    if options.plan:
        print(inspect.getdoc(discover_plans()[options.plan]))
        return
    for name, plan in discover_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("receiptflow").setLevel(logging.INFO)
    options.command(options)


def _build_topic_source(options: Namespace) -> TopicSource:
    if options.topic_folder:
        return TopicFolder(options.topic_folder, dict(options.option))
    return KafkaTopics(options.bootstrap_servers, dict(options.option))


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _trigger_kwargs(options: Namespace) -> dict:
    return {"interval_seconds": options.interval, "drain": options.drain}


def _decoder_kwargs(options: Namespace) -> dict:
    return {"decoder": DECODERS[options.decoder], "strict": options.fail_on_invalid}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="receiptflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Namespace], None]) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        return added

    job = _add_decoder_args(_add_subscription_args(add(running_totals), interval=30))
    job.add_argument(
        "--checkpoint", required=True, help="folder for state, totals and quarantine"
    )
    job.add_argument(
        "--by-topic", action="store_true", help="keep totals for each topic apart"
    )
    job.add_argument(
        "--from-latest", action="store_true", help="skip the backlog at first start"
    )
    job.add_argument(
        "--emit-when-idle", action="store_true", help="print even if nothing arrived"
    )

    job = _add_timezone_args(_add_exactly_once_args(add(daily_totals)))
    job.add_argument(
        "--by-batch-time", action="store_true", help="date sales by the job's clock"
    )
    job = _add_timezone_args(_add_exactly_once_args(add(reprocess)))
    job.add_argument(
        "--from-date", type=date.fromisoformat, required=True, help="YYYY-MM-DD"
    )
    _add_exactly_once_args(add(archive))
    _add_target_args(_add_subscription_args(add(watch), interval=30)).add_argument(
        "view", choices=VIEWS
    )

    job = _add_timezone_args(_add_target_args(add(report)))
    job.add_argument(
        "--date", type=date.fromisoformat, help="default: the newest message's date"
    )
    _add_timezone_args(_add_target_args(add(upkeep))).add_argument(
        "action", choices=MAINTENANCE_ACTIONS
    )

    job = _add_target_args(add(export))
    job.add_argument("--to", required=True, help="folder of the export")
    job.add_argument(
        "--every", type=float, help="keep it current, at this interval in seconds"
    )

    job = _add_destination_args(add(publish_drafts))
    job.add_argument(
        "tables", help="folder with receipt_drafts.parquet and item_orders.parquet"
    )
    job.add_argument(
        "--quarantine", required=True, help="folder for rejected drafts and lines"
    )

    job = _add_destination_args(add(publish_files))
    job.add_argument("files", help="folder of JSON array files")
    job.add_argument(
        "--unpack-to", required=True, help="new folder for elements and bad files"
    )

    job = _add_destination_args(add(publish_demo))
    job.add_argument(
        "--count", type=int, help="publish so many receipts at once and end"
    )
    job.add_argument("--per-second", type=int, default=10, help="default: %(default)s")
    job.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same receipts"
    )

    job = add(run)
    job.add_argument(
        "plan", choices=discover_plans(), metavar="plan", help="see the command 'plans'"
    )
    job.add_argument("tables", help="folder of Parquet tables")
    job.add_argument("--output", help="new folder for the whole result, as Parquet")

    add(plans).add_argument("plan", nargs="?", choices=discover_plans(), metavar="plan")
    return parser


def _add_location_args(parser: ArgumentParser) -> ArgumentParser:
    place = parser.add_mutually_exclusive_group()
    place.add_argument(
        "--topic-folder", help="topics kept as Parquet files instead of in Kafka"
    )
    place.add_argument(
        "--bootstrap-servers",
        default=KafkaTopics.bootstrap_servers,
        help="default: %(default)s",
    )
    add_pairs = partial(
        parser.add_argument, type=_assignment, action="append", default=[]
    )
    add_pairs(
        "--option",
        metavar="KEY=VALUE",
        help="passed on to Spark's connector; repeatable",
    )
    return parser


def _add_destination_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--topic", default=SALES_TOPIC, help="default: %(default)s")
    return _add_location_args(parser)


def _add_subscription_args(parser: ArgumentParser, interval: float) -> ArgumentParser:
    parser.add_argument(
        "--topics", nargs="+", default=[SALES_TOPIC], help="default: %(default)s"
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=interval,
        help="seconds per batch; default: %(default)s",
    )
    parser.add_argument("--drain", action="store_true", help="end after catching up")
    return _add_location_args(parser)


def _add_decoder_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--decoder", choices=DECODERS, default="strict", help="default: strict"
    )
    parser.add_argument(
        "--fail-on-invalid", action="store_true", help="stop; do not quarantine"
    )
    return parser


def _add_target_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--target", required=True, help="folder of the job's tables")
    return parser


def _add_exactly_once_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--checkpoint", help="optional; spares a restart rereading old records"
    )
    return _add_target_args(
        _add_decoder_args(_add_subscription_args(parser, interval=5))
    )


def _add_timezone_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--zone", default="UTC", help="time zone of sale dates; default: UTC"
    )
    return parser
