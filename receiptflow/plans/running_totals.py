"""All-time store totals. Records are not deduplicated; a store appears from its first line item."""

from pyspark.sql import DataFrame, SparkSession

from receiptflow.operators import totals
from receiptflow.operators.messages import decode_messages
from receiptflow.operators.receipts import filter_countable_receipts
from receiptflow.plans.common_sql import (
    WITH_MESSAGES,
    WITH_RECEIPTS,
    interval_start_sql,
    utc_date_sql,
)
from receiptflow.plans.inputs import get_receipt_source
from receiptflow.schemas import SALES_TOPIC, WEB_TOPIC
from receiptflow.sinks.all_time_target import AllTimeTarget
from receiptflow.sinks.snapshots import SnapshotRecorder
from receiptflow.sources.tables import read_table
from receiptflow.sources.topics import Topics
from receiptflow.streaming.delivery import start_consumer
from receiptflow.streaming.running_totals import RunningTotals
from receiptflow.workspace import new_scratch_path


def running_store_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the running-totals job over the sales topic; return the handler's last snapshot.

    The totals live in Spark's state store, and invalid messages go to a quarantine table.
    """
    job = RunningTotals(spark, new_scratch_path(spark, "running-totals"))
    recorder = SnapshotRecorder()
    job.start(
        get_receipt_source(folder), handler=recorder, drain=True
    ).await_termination()
    return recorder.totals or job.totals()


RUNNING_STORE_TOTALS_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, sum(amount) AS total_sales_price
    FROM decoded WHERE topic = 'sales_receipts' AND item_count > 0 GROUP BY ALL"""


def multi_topic_totals_stream(
    spark: SparkSession, folder: str, topics: Topics = (SALES_TOPIC, WEB_TOPIC)
) -> DataFrame:
    """Compute running totals per topic and store from a single multi-topic subscription.

    The default topics cover in-store and web sales.
    """
    job = RunningTotals(spark, new_scratch_path(spark, "running-totals"), by_topic=True)
    job.start(
        get_receipt_source(folder), topics, handler=None, drain=True
    ).await_termination()
    return job.totals()


MULTI_TOPIC_TOTALS_SQL = f"""{WITH_MESSAGES}
    SELECT topic, store_id, sum(amount) AS total_sales_price
    FROM decoded WHERE topic IN ('sales_receipts', 'sales_receipts_web') AND item_count > 0
    GROUP BY ALL"""


def running_totals_from_stored_state(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap all-time totals from the stored daily totals and resume from the stored offsets.

    Unlike the plain running totals, this deduplicates redelivered records.
    """
    target = AllTimeTarget(spark, new_scratch_path(spark, "all-time-target"))
    target.open_with(
        read_table(spark, folder, "store_day_totals"),
        read_table(spark, folder, "stored_offsets"),
    )
    start_consumer(
        get_receipt_source(folder), target, topics=None, drain=True
    ).await_termination()
    return target.totals()


RUNNING_TOTALS_FROM_STORED_STATE_SQL = f"""{WITH_MESSAGES},
    opening AS (
        SELECT store_id, sum(total_sales_price) AS carried FROM store_day_totals GROUP BY ALL
    ),
    since AS (
        SELECT store_id, sum(amount) AS added
        FROM valid LEFT JOIN stored_offsets USING (topic, partition_id)
        WHERE item_count > 0 AND (msg_offset < next_offset) IS NOT TRUE GROUP BY ALL
    )
    SELECT store_id, coalesce(carried, 0) AS opening_total,
        opening_total + coalesce(added, 0) AS total_sales_price
    FROM opening FULL JOIN since USING (store_id)"""


def running_totals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshots that the job would emit with one batch per day, including idle stores.

    This gives a store's all-time total as of any date without replaying the job.
    """
    log_df = get_receipt_source(folder).read(spark, [SALES_TOPIC])
    return totals.build_daily_snapshots(decode_messages(log_df), arrivals=log_df)


RUNNING_TOTALS_HISTORY_SQL = f"""{WITH_MESSAGES},
    sales AS (
        SELECT *, {utc_date_sql("received_at")} AS day FROM decoded WHERE topic = 'sales_receipts'
    )
    SELECT batch_date, store_id, sum(amount) AS total_sales_price,
        bool_or(day = batch_date) AS had_items
    FROM (SELECT DISTINCT day AS batch_date FROM sales) JOIN sales ON day <= batch_date
    WHERE item_count > 0 GROUP BY ALL"""


def running_totals_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change feed of running totals for the stores with sales in each 30-second batch.

    Each row has the previous and new total, for consumers that cannot handle full snapshots.
    """
    log_df = get_receipt_source(folder).read(spark, [SALES_TOPIC])
    return totals.compute_running_total_updates(decode_messages(log_df))


RUNNING_TOTALS_UPDATES_SQL = f"""{WITH_MESSAGES},
    batches AS (
        SELECT {interval_start_sql("received_at", 30)} AS batch_start, store_id,
            sum(amount) AS sales
        FROM decoded WHERE topic = 'sales_receipts' AND item_count > 0 GROUP BY ALL
    ),
    running AS (
        SELECT *, sum(sales) OVER (PARTITION BY store_id ORDER BY batch_start) AS total FROM batches
    )
    SELECT batch_start, store_id,
        lag(total) OVER (PARTITION BY store_id ORDER BY batch_start) AS previous_total,
        total AS total_sales_price
    FROM running"""


def batch_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's item count and sales per 30-second batch of the receipt archive.

    These are the per-batch deltas of the running totals. No state is kept between batches.
    """
    return totals.compute_batch_totals(
        filter_countable_receipts(read_table(spark, folder, "receipts"))
    )


BATCH_SALES_BY_STORE_SQL = f"""{WITH_RECEIPTS}
    SELECT {interval_start_sql("received_at", 30)} AS batch_start, store_id,
        count(*) AS item_count, sum(total_price_paid) AS batch_sales
    FROM lines GROUP BY ALL"""


def store_totals_snapshot_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the archive's store totals as one indented JSON document.

    The format matches the snapshots passed to job handlers. With no stores, the result is empty.
    """
    receipts_df = filter_countable_receipts(read_table(spark, folder, "receipts"))
    return totals.render_snapshot_document(totals.compute_store_totals(receipts_df))
