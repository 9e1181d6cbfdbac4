"""Streaming views of sales and feed health, independent of row order and batch boundaries."""

from pyspark.sql import DataFrame, SparkSession

from receiptflow.plans.common_sql import (
    WITH_MESSAGES,
    WITH_RECEIPTS,
    interval_start_sql,
    utc_date_sql,
)
from receiptflow.plans.inputs import get_receipt_source
from receiptflow.schemas import SALES_TOPIC
from receiptflow.sources.tables import stream_table
from receiptflow.streaming.feed_health import FeedHealth
from receiptflow.streaming.heavy_items import HeavyItems
from receiptflow.streaming.refunds import RefundMatches
from receiptflow.streaming.silences import StoreSilences
from receiptflow.streaming.store_activity import StoreActivity
from receiptflow.streaming.visits import CustomerVisits
from receiptflow.streaming.windows import HourlySales, SlidingSales
from receiptflow.workspace import new_scratch_path


def feed_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume, redelivery and invalid message metrics per partition and day.

    These reveal a faulty producer or partition skew before it is visible in the totals.
    """
    job = FeedHealth(spark, new_scratch_path(spark, "feed-health"))
    job.catch_up(get_receipt_source(folder).stream(spark))
    return job.health()


FEED_HEALTH_SQL = f"""{WITH_MESSAGES}
    FROM (
        SELECT topic, partition_id, {utc_date_sql("received_at")} AS received_date,
            count(*) AS row_count
        FROM receipt_log GROUP BY ALL
    ) NATURAL JOIN (
        SELECT topic, partition_id, sale_date AS received_date, count(*) AS message_count,
            count(reason) AS invalid_count, count(*) FILTER (item_count = 0) AS empty_count,
            CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
        FROM messages GROUP BY ALL
    )"""


def hourly_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly store totals by event time, excluding records over six hours late.

    Unlike the daily totals, these use the point-of-sale timestamp rather than the arrival time.
    """
    job = HourlySales(spark, new_scratch_path(spark, "hourly-sales"))
    job.catch_up(get_receipt_source(folder).stream(spark))
    return job.totals()


HOURLY_SALES_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, {interval_start_sql("least(created_at, received_at)", 3600)} AS hour_start,
        count(*) AS receipt_count, sum(amount) AS total_sales_price
    FROM decoded
    WHERE reason IS NULL AND (received_at > created_at + INTERVAL 6 HOUR) IS NOT TRUE
    GROUP BY ALL"""


def sliding_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the sales topic by store over one-hour windows that slide every 15 minutes.

    Sliding windows give a smoother trend than tumbling windows. Each receipt falls in four windows.
    """
    job = SlidingSales(spark, new_scratch_path(spark, "sliding-sales"))
    job.catch_up(get_receipt_source(folder).stream(spark, [SALES_TOPIC]))
    return job.totals()


SLIDING_SALES_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, {interval_start_sql("received_at", 900)} - to_minutes(back) AS window_start,
        count(*) AS receipt_count, sum(amount) AS total_sales_price
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM decoded)
    WHERE topic = 'sales_receipts' AND reason IS NULL GROUP BY ALL"""


def store_activity_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running profile per store with counts and the largest and latest receipts.

    Profiles are kept in Spark's state store and persist across restarts.
    """
    job = StoreActivity(spark, new_scratch_path(spark, "store-activity"))
    job.start(get_receipt_source(folder).stream(spark), drain=True).await_termination()
    return job.profiles()


STORE_ACTIVITY_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, count(*) AS receipt_count, sum(amount) AS total_sales_price,
        max(amount) AS largest_receipt, min(received_at) AS first_seen,
        max(received_at) AS last_seen,
        first(amount ORDER BY received_at DESC, amount DESC) AS last_receipt
    FROM decoded WHERE reason IS NULL GROUP BY ALL"""


def store_silence_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a known store sends no valid messages for more than a day.

    An inactive store's totals may be stale. An alert with a null ``resumed_at`` is still open.
    """
    job = StoreSilences(spark, new_scratch_path(spark, "store-silences"))
    job.catch_up(get_receipt_source(folder).stream(spark))
    return job.alerts()


STORE_SILENCE_SQL = f"""{WITH_MESSAGES}
    SELECT store_id, received_at AS last_seen,
        lead(received_at) OVER (PARTITION BY store_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT store_id, received_at FROM valid)
    QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM receipt_log))
        > last_seen + INTERVAL 24 HOUR"""


def customer_visits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize receipts into visits by customer and store, with a maximum gap of 30 minutes.

    This avoids counting two purchases on one trip as two visits. Anonymous receipts are excluded.
    """
    job = CustomerVisits(spark, new_scratch_path(spark, "visits"))
    job.catch_up(stream_table(spark, folder, "receipts"))
    return job.visits()


CUSTOMER_VISITS_SQL = f"""{WITH_RECEIPTS},
    arrivals AS (
        SELECT *, received_at > INTERVAL 30 MINUTE + lag(received_at)
            OVER (PARTITION BY store_id, customer_id ORDER BY received_at) AS anew
        FROM countable WHERE customer_id IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (anew)
            OVER (PARTITION BY store_id, customer_id ORDER BY received_at) AS visit
        FROM arrivals
    )
    SELECT store_id, customer_id, min(received_at) AS visit_start, max(received_at) AS visit_end,
        count(*) AS receipt_count, sum(amount) AS total_sales_price
    FROM numbered GROUP BY store_id, customer_id, visit"""


def refund_match_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund line to the latest purchase in the preceding 30 days, if any.

    The join keys are store, customer and item. Unmatched refunds should be reviewed.
    """
    job = RefundMatches(spark, new_scratch_path(spark, "refunds"))
    job.catch_up(stream_table(spark, folder, "receipts"))
    return job.refunds()


REFUND_MATCH_SQL = f"""{WITH_RECEIPTS}
    SELECT store_id, customer_id, item_id, received_at AS refunded_at,
        -total_price_paid AS refund_amount, (
            SELECT max(p.received_at) FROM lines p
            WHERE p.store_id = r.store_id AND p.customer_id = r.customer_id
                AND p.item_id = r.item_id AND p.total_price_paid > 0
                AND p.received_at < r.received_at
                AND p.received_at >= r.received_at - INTERVAL 720 HOUR
        ) AS purchased_at
    FROM lines r WHERE total_price_paid < 0"""


def approx_heavy_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: items on at least 0.5% of all lines, with a 0.1% error bound.

    State is bounded to about a thousand counters, regardless of catalogue size.
    """
    job = HeavyItems(spark, new_scratch_path(spark, "heavy-items"))
    job.catch_up(stream_table(spark, folder, "receipts"))
    return job.items()
