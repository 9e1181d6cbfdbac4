"""Message decoding and validation for all topics. Redelivered records are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from receiptflow.functions.decoders import lenient_json
from receiptflow.operators import audits
from receiptflow.operators.messages import (
    decode_messages,
    deduplicate_messages,
    is_valid,
    rejected_messages,
)
from receiptflow.plans.common_sql import WITH_MESSAGES, WITH_REPAIRS, json_integer_sql
from receiptflow.plans.inputs import get_receipt_source
from receiptflow.schemas import POSITION_KEY, RECEIPT_FIELDS
from receiptflow.sinks.archive import ReceiptArchive
from receiptflow.sinks.quarantine import MessageQuarantine
from receiptflow.sources.tables import read_table
from receiptflow.streaming.delivery import start_consumer
from receiptflow.workspace import new_scratch_path


def decode_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid messages into typed, nested receipts with their topic, partition and offset.

    A missing or mistyped optional ID or quantity becomes null and does not invalidate the sale.
    """
    messages = deduplicate_messages(
        read_table(spark, folder, "receipt_log"), "msg_value"
    )
    return (
        decode_messages(messages)
        .filter(is_valid())
        .select(*POSITION_KEY, *RECEIPT_FIELDS)
    )


DECODE_RECEIPTS_SQL = f"""{WITH_MESSAGES}
    SELECT topic, partition_id, msg_offset, store_id,
        {json_integer_sql("doc -> '$.customer_id'")} AS customer_id,
        {json_integer_sql("doc -> '$.receipt_id'")} AS receipt_id,
        [struct_pack(
            item_id := {json_integer_sql("json_extract(line, '$.item_id')")},
            quantity := {json_integer_sql("json_extract(line, '$.quantity')", "INT")},
            total_price_paid := CAST(json_extract_string(line, '$.total_price_paid') AS DOUBLE)
        ) FOR line IN lines] AS items
    FROM valid"""


def quarantine_messages(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Quarantine messages the daily job rejects, with their rejection reasons and raw payloads.

    Rerunning with the same ``destination`` adds only new messages.
    """
    messages = decode_messages(
        read_table(spark, folder, "receipt_log"), store_id_type="int"
    )
    quarantine = MessageQuarantine(
        spark, destination or new_scratch_path(spark, "quarantine")
    )
    quarantine.add(rejected_messages(messages))
    return quarantine.messages().drop("received_at")


QUARANTINE_MESSAGES_SQL = f"""{WITH_MESSAGES}
    FROM (
        SELECT topic, partition_id, msg_offset, CASE
            WHEN store_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'store_id_out_of_range'
            ELSE reason
        END AS reason, msg_value
        FROM messages
    ) WHERE reason IS NOT NULL"""


def strict_stop_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Report where ``strict`` mode would stop each partition and how many messages it would block.

    A partition stops at its first invalid message. Run this before enabling the option.
    """
    return audits.find_strict_mode_stops(read_table(spark, folder, "receipt_log"))


STRICT_STOP_POSITIONS_SQL = f"""{WITH_MESSAGES}
    SELECT topic, partition_id, stop_offset, count(*) FILTER (passed) AS passed_count,
        coalesce(sum(amount) FILTER (passed), 0) AS passed_sales,
        count(*) FILTER (NOT passed) AS blocked_count
    FROM (
        SELECT *,
            min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY topic, partition_id)
                AS stop_offset,
            (msg_offset >= stop_offset) IS NOT TRUE AS passed
        FROM messages
    ) GROUP BY ALL"""


def custom_decoder_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute store totals and recovered message counts using the lenient decoder.

    Use this to assess the benefit of switching the jobs to that decoder.
    """
    return audits.totals_with_decoder(
        read_table(spark, folder, "receipt_log"), lenient_json
    )


CUSTOM_DECODER_TOTALS_SQL = f"""{WITH_REPAIRS}
    SELECT store_id, count(*) AS message_count, count(*) FILTER (recovered) AS recovered_count,
        sum(amount) AS total_sales_price
    FROM lenient GROUP BY ALL"""


def archive_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all topics into a typed archive and a quarantine, and return a daily summary of both.

    Topics have limited retention; the archive stores each message exactly once, organized by date.
    """
    archive = ReceiptArchive(spark, new_scratch_path(spark, "archive"))
    start_consumer(
        get_receipt_source(folder), archive, topics=None, drain=True
    ).await_termination()
    return archive.daily_summary()


ARCHIVE_SUMMARY_SQL = f"""{WITH_MESSAGES}
    SELECT sale_date, count(amount) AS receipt_count,
        CAST(coalesce(sum(item_count), 0) AS BIGINT) AS item_count,
        coalesce(sum(amount), 0) AS total_sales_price, count(reason) AS quarantined_count
    FROM messages GROUP BY ALL"""


def resent_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Find receipts published more than once and the amount by which they overstate sales.

    Offset-based deduplication misses these. Duplicates are matched on byte-identical payloads
    because receipt IDs are reused too often to serve as a key.
    """
    return audits.find_duplicate_payloads(read_table(spark, folder, "receipt_log"))


RESENT_RECEIPTS_SQL = f"""{WITH_MESSAGES}
    SELECT topic, partition_id, msg_offset, store_id,
        count(*) OVER (PARTITION BY msg_value) AS copy_count,
        (copy_count - 1) * amount AS extra_sales
    FROM valid
    QUALIFY copy_count > 1 AND row_number() OVER (
        PARTITION BY msg_value ORDER BY received_at, topic, partition_id, msg_offset
    ) = 1"""


def message_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types sent by producers to detect schema drift.

    Every message that is a standard JSON object is included, even if it is not a valid receipt.
    """
    return audits.profile_fields(read_table(spark, folder, "receipt_log"))


MESSAGE_FIELD_PROFILE_SQL = rf"""{WITH_MESSAGES},
    standard AS (
        FROM messages
        WHERE json_type(doc) = 'OBJECT'
            AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '', 'g'), 'NaN|Infinity')
    ),
    objects AS (
        SELECT topic, partition_id, msg_offset, 'receipt' AS scope, doc AS object FROM standard
        UNION ALL
        SELECT topic, partition_id, msg_offset, 'item', unnest(lines) FROM standard
    )
    SELECT topic, scope, field.key AS field_name,
        CASE
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type)
        END AS json_type,
        count(*) AS occurrence_count, count(DISTINCT (partition_id, msg_offset)) AS message_count
    FROM (FROM objects WHERE json_type(object) = 'OBJECT'), LATERAL json_each(object) AS field
    GROUP BY ALL"""
