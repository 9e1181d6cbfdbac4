"""Daily totals job and target maintenance. Messages are deduplicated; store IDs are 32-bit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.dates import DAY, utc_date
from receiptflow.functions.decoders import lenient_json
from receiptflow.operators import totals
from receiptflow.operators.messages import decode_messages, deduplicate_sales
from receiptflow.operators.offsets import filter_consumed
from receiptflow.operators.ranges import get_last_written_offsets
from receiptflow.plans.common_sql import WITH_MESSAGES, WITH_RECEIPTS, WITH_REPAIRS
from receiptflow.plans.inputs import (
    create_seeded_target,
    create_empty_target,
    get_receipt_source,
)
from receiptflow.schemas import (
    TOPIC_PARTITION_KEY,
    SALES_TOPIC,
    STORE_DAY_KEY,
    STORE_DAY_TOTALS_SCHEMA,
)
from receiptflow.sinks.export import export_totals
from receiptflow.sinks.snapshots import SnapshotRecorder
from receiptflow.sources.tables import read_table, stream_table
from receiptflow.streaming.daily_totals import (
    reprocess_daily_totals,
    start_daily_totals,
)
from receiptflow.streaming.upserts import IdempotentUpserts
from receiptflow.workspace import materialize, new_scratch_path


def daily_store_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on the sales topic with an empty target and return the totals.

    Each batch commits its totals, rejected messages and offsets atomically. The sale date is the
    UTC date on which the message was received.
    """
    target = create_empty_target(spark)
    start_daily_totals(
        get_receipt_source(folder), target, handler=None, drain=True
    ).await_termination()
    return target.totals()


DAILY_STORE_TOTALS_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, sale_date, sum(amount) AS total_sales_price
    FROM daily WHERE topic = 'sales_receipts' GROUP BY ALL"""


def daily_totals_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the daily job on all topics from its stored tables and process the backlog.

    No checkpoint is needed. Partitions without a stored offset start from the earliest offset, and
    rows with no new sales are unchanged.
    """
    target = create_seeded_target(spark, folder)
    job = start_daily_totals(
        get_receipt_source(folder), target, topics=None, handler=None, drain=True
    )
    job.await_termination()
    return target.totals()


DAILY_TOTALS_RESUME_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, sale_date, sum(total_sales_price) AS total_sales_price
    FROM (
        FROM store_day_totals
        UNION ALL
        SELECT store_id, sale_date, amount
        FROM daily LEFT JOIN stored_offsets USING (topic, partition_id)
        WHERE (msg_offset < next_offset) IS NOT TRUE
    ) GROUP BY ALL"""


def today_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job with periodic reporting of today's totals and return the last report.

    Reports include only committed data. "Today" is the date of the latest message read, so a job
    working through a backlog reports the date it has reached.
    """
    target = create_empty_target(spark)
    recorder = SnapshotRecorder()
    job = start_daily_totals(
        get_receipt_source(folder), target, handler=recorder, drain=True
    )
    job.await_termination()
    return recorder.totals


TODAY_SALES_REPORT_SQL = f"""{WITH_MESSAGES}
    SELECT sale_date AS report_date, store_id, sum(amount) AS total_sales_price
    FROM daily
    WHERE topic = 'sales_receipts'
        AND sale_date = (SELECT max(sale_date) FROM messages WHERE topic = 'sales_receipts')
    GROUP BY ALL"""


def recover_quarantined_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals for all topics after retrying the quarantine with the lenient decoder.

    Sales rejected for minor producer errors are added exactly once, under their original dates.
    """
    target = create_empty_target(spark)
    target.consume(get_receipt_source(folder).read(spark))
    target.recover(lenient_json)
    return target.totals()


RECOVER_QUARANTINED_SALES_SQL = f"""{WITH_REPAIRS}
    SELECT store_id, sale_date, sum(amount) AS total_sales_price
    FROM lenient WHERE store_id BETWEEN -2147483648 AND 2147483647 GROUP BY ALL"""


def partition_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by topic partition and store across all dates.

    Use this to trace an incorrect total back to a partition.
    """
    messages = decode_messages(
        read_table(spark, folder, "receipt_log"), store_id_type="int"
    )
    return totals.compute_counts_and_totals(
        deduplicate_sales(messages), *TOPIC_PARTITION_KEY, "store_id"
    )


PARTITION_STORE_SALES_SQL = f"""{WITH_MESSAGES}
    SELECT topic, partition_id, store_id, count(*) AS receipt_count,
        sum(amount) AS total_sales_price
    FROM daily GROUP BY ALL"""


def upsert_add_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all pending deltas, including retries, into the stored totals and return the result.

    Each delta increments its matching row or inserts a new one. A failed merge leaves the table
    unchanged.
    """
    target = create_seeded_target(spark, folder, offsets=False)
    target.add_amounts(read_table(spark, folder, "total_deltas"))
    return target.totals()


UPSERT_ADD_TOTALS_SQL = """
    SELECT store_id, sale_date,
        coalesce(total_sales_price + added, total_sales_price, added) AS total_sales_price
    FROM store_day_totals FULL JOIN (
        SELECT store_id, sale_date, sum(amount) AS added
        FROM total_deltas WHERE isfinite(amount) GROUP BY ALL
    ) USING (store_id, sale_date)"""


def upsert_totals_once_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream pending deltas into the stored totals idempotently and return the changed rows.

    A plain additive upsert double-counts retried transactions. To prevent that, applied
    transactions are recorded in the same commit as the totals.
    """
    stored_totals = read_table(spark, folder, "store_day_totals")
    job = IdempotentUpserts(spark, new_scratch_path(spark, "upserts"))
    job.open_with(stored_totals)
    job.catch_up(stream_table(spark, folder, "total_deltas"))
    return job.changed_rows(stored_totals)


UPSERT_TOTALS_ONCE_SQL = """
    SELECT store_id, sale_date, stored.store_id IS NULL AS inserted,
        stored.total_sales_price AS old_total, delta_count,
        coalesce(old_total, 0) + added AS total_sales_price
    FROM (
        SELECT store_id, sale_date, count(*) AS delta_count, sum(amount) AS added
        FROM (SELECT DISTINCT * FROM total_deltas WHERE isfinite(amount)) GROUP BY ALL
    ) LEFT JOIN store_day_totals stored USING (store_id, sale_date)"""


def upsert_replace_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the recorded batches' end offsets into the stored offsets (last write wins).

    A later batch takes precedence even if its offset is lower, so that a consumer can be rewound.
    """
    target = create_seeded_target(spark, folder, totals=False)
    previous_offsets = target.offsets().select(
        *TOPIC_PARTITION_KEY, F.col("next_offset").alias("previous_offset")
    )
    target.replace_offsets(
        get_last_written_offsets(read_table(spark, folder, "batch_ranges"))
    )
    return previous_offsets.join(
        target.offsets().select(*TOPIC_PARTITION_KEY, "next_offset"),
        TOPIC_PARTITION_KEY,
        "right",
    )


UPSERT_REPLACE_OFFSETS_SQL = """
    SELECT topic, partition_id, stored.next_offset AS previous_offset,
        coalesce(until_offset, stored.next_offset) AS next_offset
    FROM stored_offsets stored FULL JOIN (
        SELECT DISTINCT ON (topic, partition_id) * FROM batch_ranges ORDER BY batch_time DESC
    ) USING (topic, partition_id)"""


def clean_rebuild_target(spark: SparkSession, folder: str) -> DataFrame:
    """Fully rebuild the daily target from the sales topic and return its totals and offsets.

    Use this to recover when the stored tables are unreliable. Dates no longer retained in the log
    are lost.
    """
    target = create_seeded_target(spark, folder)
    target.rebuild(get_receipt_source(folder).read(spark, [SALES_TOPIC]))
    rebuilt_totals = target.totals().select(F.lit("totals").alias("table_name"), "*")
    offsets = target.offsets().select(
        F.lit("offsets").alias("table_name"), *TOPIC_PARTITION_KEY, "next_offset"
    )
    return rebuilt_totals.unionByName(offsets, allowMissingColumns=True)


CLEAN_REBUILD_TARGET_SQL = f"""{WITH_MESSAGES}
    SELECT 'totals' AS table_name, store_id, sale_date, sum(amount) AS total_sales_price
    FROM daily WHERE topic = 'sales_receipts' GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'offsets' AS table_name, topic, partition_id, max(msg_offset) + 1 AS next_offset
    FROM receipt_log WHERE topic = 'sales_receipts' GROUP BY ALL"""


def backfill_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill totals from the receipt archive, overwriting the dates it covers.

    Receipts that cannot be aggregated are written to a quarantine table in the same commit.
    """
    target = create_seeded_target(spark, folder, offsets=False)
    target.backfill(read_table(spark, folder, "receipts"))
    return target.totals()


BACKFILL_DAILY_TOTALS_SQL = f"""{WITH_RECEIPTS}
    FROM store_day_totals WHERE sale_date NOT IN (SELECT sale_date FROM countable)
    UNION ALL
    SELECT store_id, sale_date, sum(amount) FROM countable GROUP BY ALL"""


def reconcile_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute totals from committed messages and return mismatches with the stored totals.

    A mismatch is a row that is missing, extra, or differs by more than half a cent. Only dates
    present in the recomputed totals are compared.
    """
    committed = filter_consumed(
        read_table(spark, folder, "receipt_log"),
        read_table(spark, folder, "stored_offsets"),
    )
    sales = deduplicate_sales(
        decode_messages(committed, store_id_type="int"), "received_at"
    )
    recomputed_totals = materialize(totals.daily_totals(sales), "recount")
    return totals.find_total_mismatches(
        read_table(spark, folder, "store_day_totals"), recomputed_totals
    )


RECONCILE_STORED_TOTALS_SQL = f"""{WITH_MESSAGES},
    recount AS (
        SELECT store_id, sale_date, sum(amount) AS recounted_total
        FROM daily JOIN stored_offsets USING (topic, partition_id)
        WHERE msg_offset < next_offset GROUP BY ALL
    ),
    stored AS (FROM store_day_totals WHERE sale_date IN (SELECT sale_date FROM recount))
    SELECT store_id, sale_date, total_sales_price AS stored_total, recounted_total, CASE
        WHEN stored.store_id IS NULL THEN 'missing'
        WHEN recount.store_id IS NULL THEN 'extra'
        ELSE 'differs'
    END AS status
    FROM stored FULL JOIN recount USING (store_id, sale_date)
    WHERE (abs(total_sales_price - recounted_total) <= 0.005) IS NOT TRUE"""


def export_daily_totals(
    spark: SparkSession, folder: str, export: str | None = None
) -> DataFrame:
    """Export the stored totals as plain Parquet, apply the pending deltas, and export again.

    The result is read only from the exported files. ``refreshed`` flags the dates written by the
    second export: those that received a delta, even a zero one.
    """
    target = create_seeded_target(spark, folder, offsets=False)
    export = export or new_scratch_path(spark, "export")
    export_totals(target, export)
    target.add_amounts(read_table(spark, folder, "total_deltas"))
    is_refreshed = F.col("sale_date").isin(export_totals(target, export))
    exported = spark.read.schema(STORE_DAY_TOTALS_SCHEMA).parquet(export)
    return exported.select(
        *STORE_DAY_KEY, "total_sales_price", is_refreshed.alias("refreshed")
    )


EXPORT_DAILY_TOTALS_SQL = f"""
    SELECT *, sale_date IN (SELECT sale_date FROM total_deltas WHERE isfinite(amount)) AS refreshed
    FROM ({UPSERT_ADD_TOTALS_SQL})"""


def reprocess_from_date(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on all topics, then reprocess every date after the log's first date.

    The first date is skipped because retention may have removed some of its messages. Later dates
    are recomputed from the log, overwriting the stored totals.
    """
    source = get_receipt_source(folder)
    target = create_seeded_target(spark, folder)
    checkpoint = new_scratch_path(spark, "progress")
    options = {"topics": None, "checkpoint": checkpoint, "handler": None, "drain": True}
    start_daily_totals(source, target, **options).await_termination()
    if first_date := source.read(spark).agg(utc_date(F.min("received_at"))).first()[0]:
        reprocess_daily_totals(
            source, target, first_date + DAY, **options
        ).await_termination()
    return target.totals()


REPROCESS_FROM_DATE_SQL = f"""{WITH_MESSAGES},
    first_date AS (SELECT min(sale_date) FROM messages)
    SELECT store_id, sale_date, sum(total_sales_price) AS total_sales_price
    FROM (
        FROM store_day_totals WHERE (sale_date > (FROM first_date)) IS NOT TRUE
        UNION ALL
        SELECT store_id, sale_date, amount
        FROM daily LEFT JOIN stored_offsets USING (topic, partition_id)
        WHERE (msg_offset < next_offset) IS NOT TRUE OR sale_date > (FROM first_date)
    ) GROUP BY ALL"""
