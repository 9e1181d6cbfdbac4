"""Producer plans that convert drafts, archived receipts and files into topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.operators.drafts import (
    HEADER_IDS,
    assemble_receipts,
    coerce_headers,
    price_lines,
)
from receiptflow.operators.receipts import is_countable, with_amounts, with_json_message
from receiptflow.plans.common_sql import decoded_sql, json_integer_sql
from receiptflow.schemas import SALES_TOPIC
from receiptflow.sinks.snapshots import SnapshotRecorder
from receiptflow.sources.files import load_receipts, read_file_folder, unpack_messages
from receiptflow.sources.tables import read_table
from receiptflow.sources.topics import TopicFolder, TopicSource
from receiptflow.streaming.running_totals import RunningTotals
from receiptflow.workspace import materialize, new_scratch_path, run_concurrently


def _integer_sql(column: str) -> str:
    return rf"TRY_CAST(regexp_extract({column}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)"


def coerce_receipt_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Cast draft receipt headers to integers and list the fields that fail to convert.

    Surrounding whitespace, a sign and leading zeros are accepted. Invalid values never fail the
    job, so all errors can be fixed in one pass.
    """
    return coerce_headers(read_table(spark, folder, "receipt_drafts"))


COERCE_RECEIPT_DRAFTS_SQL = f"""
    SELECT *, concat_ws(',',
        CASE WHEN store_id IS NULL THEN 'store_id' END,
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN receipt_id IS NULL THEN 'receipt_id' END
    ) AS bad_fields
    FROM (
        SELECT draft_id, {_integer_sql("store_id")} AS store_id,
            {_integer_sql("customer_id")} AS customer_id, {_integer_sql("receipt_id")} AS receipt_id
        FROM receipt_drafts
    )"""


def item_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cast draft line items to numeric types and compute each total as unit price times quantity.

    A value that fails to convert becomes null in its column. No rounding is applied.
    """
    return price_lines(read_table(spark, folder, "item_orders"))


ITEM_LINE_TOTALS_SQL = rf"""
    SELECT * EXCLUDE (price), CASE WHEN isfinite(price) THEN price END AS unit_price,
        unit_price * quantity AS total_price_paid
    FROM (
        SELECT line_id, draft_id, {_integer_sql("item_id")} AS item_id,
            {_integer_sql("quantity")} AS quantity,
            TRY_CAST(regexp_extract(
                unit_price, '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1
            ) AS DOUBLE) AS price
        FROM item_orders
    )"""


def publish_receipts(
    spark: SparkSession,
    folder: str,
    destination: TopicSource | None = None,
    topic: str = SALES_TOPIC,
    quarantine: str | None = None,
) -> DataFrame:
    """Number, validate and nest draft receipts, then publish and return the messages.

    Rejected drafts and orphaned line items are appended to separate tables under ``quarantine``.
    """
    destination = destination or TopicFolder(new_scratch_path(spark, "topic"))
    quarantine = quarantine or new_scratch_path(spark, "draft-quarantine")
    receipts, rejected_drafts, orphan_lines = assemble_receipts(
        read_table(spark, folder, "receipt_drafts"),
        read_table(spark, folder, "item_orders"),
    )
    encoded = with_json_message(with_amounts(receipts)).select(
        "draft_id",
        *HEADER_IDS,
        F.col("item_count").cast("bigint"),
        F.col("amount").alias("receipt_total"),
        "message",
    )
    messages, *_ = run_concurrently(
        spark,
        lambda: materialize(encoded, "messages"),
        lambda: rejected_drafts.write.mode("append").parquet(f"{quarantine}/drafts"),
        lambda: orphan_lines.write.mode("append").parquet(f"{quarantine}/lines"),
    )
    destination.publish(messages, topic)
    return messages


def encode_receipts(
    spark: SparkSession,
    folder: str,
    destination: TopicSource | None = None,
    topic: str = SALES_TOPIC,
) -> DataFrame:
    """Republish the archive's countable receipts and return the messages.

    Use this to repopulate a topic or bootstrap a new consumer. Each message decodes back to its
    original receipt.
    """
    messages = with_json_message(
        read_table(spark, folder, "receipts").filter(is_countable())
    )
    (destination or TopicFolder(new_scratch_path(spark, "topic"))).publish(
        messages, topic
    )
    return messages.select(
        "receipt_id", "store_id", "customer_id", "received_at", "message"
    )


def load_receipt_files(
    spark: SparkSession,
    folder: str,
    destination: str | None = None,
    file_folder: str | None = None,
) -> DataFrame:
    """Load JSON array files into a typed receipt table and return each element with its file ID.

    Files are read from ``file_folder`` if given, otherwise from the ``receipt_files`` table.
    Unreadable files are quarantined alongside the receipts under ``destination``.
    """
    if file_folder:
        files = read_file_folder(spark, file_folder)
    else:
        files = read_table(spark, folder, "receipt_files")
    receipts = load_receipts(
        files, destination or new_scratch_path(spark, "file-receipts")
    ).elements
    item_count = F.array_size("items").alias("item_count")
    return receipts.select("file_id", "element_no", *HEADER_IDS, item_count)


_FILE_ELEMENTS_SQL = """
    arrays AS (
        SELECT file_id,
            json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]') AS list
        FROM receipt_files
    ),
    elements AS (
        SELECT file_id, CAST(generate_subscripts(list, 1) AS INT) AS element_no,
            unnest(list) AS element
        FROM arrays
    )"""

LOAD_RECEIPT_FILES_SQL = f"""
    WITH {_FILE_ELEMENTS_SQL}
    SELECT file_id, element_no, {json_integer_sql("element -> '$.store_id'")} AS store_id,
        {json_integer_sql("element -> '$.customer_id'")} AS customer_id,
        {json_integer_sql("element -> '$.receipt_id'")} AS receipt_id,
        CASE WHEN json_type(element, '$.items') = 'ARRAY'
            THEN CAST(json_array_length(element, '$.items') AS INT)
        END AS item_count
    FROM elements"""


def receipt_files_to_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish JSON array files to a topic, compute running totals, and return the last snapshot.

    This is the end-to-end pipeline for point-of-sale file uploads. Unreadable files and invalid
    elements are quarantined.
    """
    files = unpack_messages(
        read_table(spark, folder, "receipt_files"), new_scratch_path(spark, "files")
    )
    topic = TopicFolder(new_scratch_path(spark, "topic"))
    topic.publish(files.elements)
    job = RunningTotals(spark, new_scratch_path(spark, "running-totals"))
    recorder = SnapshotRecorder()
    job.start(topic, handler=recorder, drain=True).await_termination()
    return recorder.totals or job.totals()


RECEIPT_FILES_TO_TOTALS_SQL = f"""
    WITH {_FILE_ELEMENTS_SQL},
    sent AS (SELECT encode(CAST(element AS VARCHAR)) AS msg_value FROM elements),
    {decoded_sql("sent")}
    SELECT store_id, sum(amount) AS total_sales_price
    FROM decoded WHERE item_count > 0 GROUP BY ALL"""
