"""Reports on consumer offsets and the offsets available in the log."""

from pyspark.sql import DataFrame, SparkSession

from receiptflow.operators import offsets
from receiptflow.operators.messages import deduplicate_messages
from receiptflow.plans.common_sql import utc_date_sql
from receiptflow.schemas import SALES_TOPIC, WEB_TOPIC
from receiptflow.sources.tables import read_table
from receiptflow.workspace import materialize, new_scratch_path


def starting_offsets(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Return starting offsets for the sales and web topics, flagging any that are out of range.

    The offsets are also written to ``destination`` as a single JSON object.
    """
    positions = offsets.resume_positions(
        read_table(spark, folder, "stored_offsets"),
        read_table(spark, folder, "receipt_log"),
        [SALES_TOPIC, WEB_TOPIC],
    )
    positions = materialize(positions, "resume-positions")
    offsets_json = offsets.offsets_to_json(positions)
    offsets_json.write.text(destination or new_scratch_path(spark, "start-offsets"))
    return positions


STARTING_OFFSETS_SQL = """
    SELECT topic, partition_id, coalesce(next_offset, 0) AS start_offset, first_offset, end_offset,
        CASE
            WHEN next_offset IS NULL THEN 'new'
            WHEN first_offset IS NULL THEN 'no_messages'
            WHEN next_offset < first_offset THEN 'expired'
            WHEN next_offset > end_offset THEN 'ahead'
            ELSE 'ok'
        END AS status
    FROM stored_offsets FULL JOIN (
        SELECT topic, partition_id, min(msg_offset) AS first_offset,
            max(msg_offset) + 1 AS end_offset
        FROM receipt_log GROUP BY ALL
    ) USING (topic, partition_id)
    WHERE topic IN ('sales_receipts', 'sales_receipts_web')"""


def uncommitted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backlog for a consumer resuming from the stored offsets.

    Messages are deduplicated by topic, partition and offset, and keep their raw payloads.
    """
    pending = offsets.filter_pending(
        read_table(spark, folder, "receipt_log"),
        read_table(spark, folder, "stored_offsets"),
    )
    return deduplicate_messages(pending, "msg_value", "received_at")


UNCOMMITTED_MESSAGES_SQL = """
    SELECT DISTINCT topic, partition_id, msg_offset, msg_value, received_at
    FROM receipt_log LEFT JOIN stored_offsets USING (topic, partition_id)
    WHERE (msg_offset < next_offset) IS NOT TRUE"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag between each partition's stored offset and its end offset.

    Offsets can have gaps, so the result also includes the pending message count, along with the
    arrival time of the oldest pending message.
    """
    return offsets.compute_consumer_lag(
        read_table(spark, folder, "receipt_log"),
        read_table(spark, folder, "stored_offsets"),
    )


CONSUMER_LAG_SQL = """
    SELECT topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
        end_offset - next_offset AS offset_lag,
        count(DISTINCT msg_offset) FILTER ((msg_offset < next_offset) IS NOT TRUE) AS pending_count,
        min(received_at) FILTER ((msg_offset < next_offset) IS NOT TRUE) AS oldest_pending_at
    FROM receipt_log FULL JOIN stored_offsets USING (topic, partition_id)
    GROUP BY 1, 2, 3"""


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The runs of offsets that are missing inside each partition.

    Compaction and transaction markers leave gaps, but so do lost records.
    """
    return offsets.gaps(read_table(spark, folder, "receipt_log"))


OFFSET_GAPS_SQL = """
    SELECT topic, partition_id,
        lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1
            AS from_offset,
        msg_offset AS until_offset, until_offset - from_offset AS missing_count
    FROM receipt_log QUALIFY missing_count > 0"""


def rewind_offsets_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offsets a consumer must rewind to in order to reprocess from each date onward.

    Arrival times may be out of offset order, so ``replay_count`` can include older messages.
    """
    return offsets.rewind_points(read_table(spark, folder, "receipt_log"))


REWIND_OFFSETS_BY_DATE_SQL = f"""
    WITH positions AS (
        SELECT DISTINCT topic, partition_id, msg_offset, {utc_date_sql("received_at")} AS day
        FROM receipt_log
    ),
    starts AS (
        SELECT from_date, topic, partition_id,
            coalesce(min(msg_offset) FILTER (day >= from_date), max(msg_offset) + 1) AS start_offset
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT day) FROM positions)) AS from_date FROM positions
        )
        GROUP BY ALL
    )
    SELECT starts.*, count(*) FILTER (msg_offset >= start_offset) AS replay_count
    FROM starts JOIN positions USING (topic, partition_id) GROUP BY ALL"""
