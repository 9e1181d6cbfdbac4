"""Reports on what a consumer's recorded batches read, wrote, skipped and replayed."""

from pyspark.sql import DataFrame, SparkSession

from receiptflow.operators import ranges
from receiptflow.plans.common_sql import WITH_MESSAGES, utc_date_sql
from receiptflow.sources.tables import read_table
from receiptflow.workspace import materialize

_OFFSET_IN_RANGE_SQL = """m.topic = r.topic AND m.partition_id = r.partition_id
    AND m.msg_offset >= r.from_offset AND m.msg_offset < r.until_offset"""


def _read_log_and_ranges(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "receipt_log"), read_table(
        spark, folder, "batch_ranges"
    )


def offset_range_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that each recorded batch read.

    Use this to trace a batch back to its input. A replayed message appears once for each batch.
    """
    return ranges.join_messages_to_ranges(*_read_log_and_ranges(spark, folder))


OFFSET_RANGE_SLICE_SQL = f"""
    SELECT DISTINCT batch_time, m.topic, m.partition_id, msg_offset,
        CAST(octet_length(msg_value) AS INT) AS value_bytes
    FROM receipt_log m JOIN batch_ranges r ON {_OFFSET_IN_RANGE_SQL}"""


def daily_totals_by_batch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily store totals, dating each sale by the batch that first read it.

    This is the expected output of a consumer that dates sales by processing time. Replayed
    messages are counted once, and messages that no batch read are excluded.
    """
    return ranges.totals_by_first_read(*_read_log_and_ranges(spark, folder))


DAILY_TOTALS_BY_BATCH_TIME_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, {utc_date_sql("first_read_at")} AS sale_date, sum(amount) AS total_sales_price
    FROM (
        SELECT store_id, amount,
            (SELECT min(batch_time) FROM batch_ranges r WHERE {_OFFSET_IN_RANGE_SQL}) AS first_read_at
        FROM daily m
    ) WHERE first_read_at IS NOT NULL GROUP BY ALL"""


def ordered_partition_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Write upserts grouped by offset range, in ascending store order to prevent deadlocks."""
    return materialize(
        ranges.ordered_upserts(*_read_log_and_ranges(spark, folder)), "ordered-upserts"
    )


ORDERED_PARTITION_UPSERTS_SQL = f"""{WITH_MESSAGES}
    SELECT batch_time, m.topic, m.partition_id,
        CAST(row_number() OVER (PARTITION BY batch_time, m.topic, m.partition_id ORDER BY store_id)
            AS INT) AS write_no,
        store_id, {utc_date_sql("batch_time")} AS sale_date, sum(amount) AS amount
    FROM daily m JOIN batch_ranges r ON {_OFFSET_IN_RANGE_SQL}
    GROUP BY batch_time, m.topic, m.partition_id, store_id"""


def batch_upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the totals rows and offset rows that each recorded batch upserts into its target.

    This measures the write load on the consumer's target database.
    """
    return ranges.upsert_counts(*_read_log_and_ranges(spark, folder))


BATCH_UPSERT_COUNTS_SQL = f"""{WITH_MESSAGES}
    SELECT batch_time, count(DISTINCT (r.topic, r.partition_id)) AS offset_upserts,
        count(DISTINCT (r.topic, r.partition_id, store_id)) FILTER (store_id IS NOT NULL)
            AS total_upserts,
        count(DISTINCT store_id) AS store_count
    FROM batch_ranges r LEFT JOIN daily m ON {_OFFSET_IN_RANGE_SQL} GROUP BY ALL"""


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each store's sales that the recorded batches skipped or counted more than once.

    This quantifies the sales impact of lost and duplicate deliveries. Messages beyond a partition's
    highest recorded offset are still pending and are excluded.
    """
    return ranges.audit_delivery(*_read_log_and_ranges(spark, folder))


DELIVERY_AUDIT_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, count(*) AS due_count, count(*) FILTER (reads = 0) AS lost_count,
        coalesce(sum(amount) FILTER (reads = 0), 0) AS lost_sales,
        CAST(sum(greatest(reads - 1, 0)) AS BIGINT) AS extra_count,
        sum(greatest(reads - 1, 0) * amount) AS extra_sales
    FROM (
        SELECT store_id, amount, (SELECT count(*) FROM batch_ranges r WHERE {_OFFSET_IN_RANGE_SQL}) AS reads
        FROM valid m
        WHERE msg_offset < (
            SELECT max(until_offset) FROM batch_ranges r
            WHERE m.topic = r.topic AND m.partition_id = r.partition_id
        )
    ) GROUP BY ALL"""


def range_continuity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches whose start offset differs from the previous batch's end offset.

    A gap means offsets were skipped; a rewind means they were replayed. The log is not read.
    """
    return ranges.find_range_discontinuities(read_table(spark, folder, "batch_ranges"))


RANGE_CONTINUITY_AUDIT_SQL = """
    SELECT topic, partition_id, batch_time,
        lag(until_offset) OVER (PARTITION BY topic, partition_id ORDER BY batch_time)
            AS previous_until,
        from_offset, CASE WHEN from_offset > previous_until THEN 'skip' ELSE 'replay' END AS kind,
        abs(from_offset - previous_until) AS offset_count
    FROM batch_ranges QUALIFY offset_count > 0"""
