"""Recovery drills: what each delivery guarantee leaves behind after a failure."""

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.dates import shift_timestamp
from receiptflow.operators.calendar import time_span
from receiptflow.operators.offsets import filter_consumed
from receiptflow.operators.totals import total
from receiptflow.plans.common_sql import WITH_MESSAGES
from receiptflow.plans.inputs import create_empty_target, get_receipt_source
from receiptflow.sinks.consumer_target import ConsumerTarget
from receiptflow.sources.tables import read_table
from receiptflow.streaming.delivery import (
    DeliveredSales,
    start_at_least_once,
    start_at_most_once,
    start_exactly_once,
)
from receiptflow.workspace import new_scratch_path

WEEK = timedelta(hours=168)


class PlannedCrash(RuntimeError):
    """The failure that a drill brings about."""


def delivery_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Each partition's offset, count and sum after a crash, a replay and a lost checkpoint.

    In the log's first week the job crashes once, between writing a batch and Spark's recording of
    it, and is restarted, which replays that batch. Then it loses its checkpoint and is offered the
    whole log, that week included.
    """
    source = get_receipt_source(folder)
    target = create_empty_target(spark)
    log = source.stream(spark)
    checkpoint = new_scratch_path(spark, "progress")
    so_far = log.filter(
        F.col("received_at")
        < shift_timestamp(time_span(source.read(spark)).first, WEEK)
    )

    def run(records: DataFrame, **options) -> None:
        start_exactly_once(records, target, drain=True, **options).await_termination()

    def crash(_: DataFrame) -> None:
        raise PlannedCrash(
            "the batch is written, but not yet recorded in the checkpoint"
        )

    try:
        run(so_far, checkpoint=checkpoint, after_commit=crash)
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    run(so_far, checkpoint=checkpoint)
    run(log)
    return target.offsets()


DELIVERY_EXACTLY_ONCE_SQL = f"""{WITH_MESSAGES}
    SELECT topic, partition_id, max(msg_offset) + 1 AS next_offset,
        count(daily.amount) AS valid_count, coalesce(sum(daily.amount), 0) AS total_sales_price
    FROM messages LEFT JOIN daily USING (topic, partition_id, msg_offset) GROUP BY ALL"""


def delivery_at_least_once(spark: SparkSession, folder: str) -> DataFrame:
    """Store totals when a consumer dies at the stored offsets and restarts from the earliest.

    No sale is lost, but those before the failure are delivered twice.
    """
    log = get_receipt_source(folder).stream(spark)
    output = DeliveredSales(spark, new_scratch_path(spark, "delivered"))
    for records in (
        filter_consumed(log, read_table(spark, folder, "stored_offsets")),
        log,
    ):
        start_at_least_once(records, output.append, drain=True).await_termination()
    return _aggregate_deliveries_by_store(output)


DELIVERY_AT_LEAST_ONCE_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, count(*) AS delivery_count, sum(amount) AS total_sales_price
    FROM (
        SELECT store_id, amount FROM decoded
        UNION ALL
        SELECT store_id, amount FROM decoded JOIN stored_offsets USING (topic, partition_id)
        WHERE msg_offset < next_offset
    ) WHERE amount IS NOT NULL GROUP BY ALL"""


def delivery_at_most_once(spark: SparkSession, folder: str) -> DataFrame:
    """Store totals when a consumer dies at the stored offsets and skips the backlog on restart.

    It comes back a week before the log's end. No sale counts twice, but those in between are lost.
    """
    source = get_receipt_source(folder)
    log = source.stream(spark)
    restart = time_span(source.read(spark)).before_end(WEEK)
    progress = ConsumerTarget(spark, new_scratch_path(spark, "claims"))
    output = DeliveredSales(spark, new_scratch_path(spark, "delivered"))
    until_failure = filter_consumed(log, read_table(spark, folder, "stored_offsets"))
    for records in (until_failure, log.filter(F.col("received_at") >= restart)):
        start_at_most_once(
            records, progress, output.append, drain=True
        ).await_termination()
    return _aggregate_deliveries_by_store(output)


DELIVERY_AT_MOST_ONCE_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, count(*) AS delivery_count, sum(amount) AS total_sales_price
    FROM valid LEFT JOIN stored_offsets USING (topic, partition_id)
    WHERE msg_offset < next_offset
        OR received_at >= (SELECT max(received_at) - INTERVAL 168 HOUR FROM receipt_log)
    GROUP BY ALL"""


def _aggregate_deliveries_by_store(output: DeliveredSales) -> DataFrame:
    return (
        output.read()
        .groupBy("store_id")
        .agg(F.count("*").alias("delivery_count"), total())
    )
