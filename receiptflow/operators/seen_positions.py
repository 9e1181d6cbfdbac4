"""Track the exact log positions a consumer has read, using offset bitmaps per received date.

A redelivered record keeps its original timestamp, so a batch is only checked against the
bitmaps for its own dates, regardless of how long the consumer has been running.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.dates import utc_date
from receiptflow.functions.offset_bits import offset_bitmask, block_index, holds
from receiptflow.operators import skew
from receiptflow.operators.calendar import collect_distinct_dates
from receiptflow.schemas import TOPIC_PARTITION_KEY

BITMAP_SCHEMA = (
    "block bigint, topic string, partition_id bigint, seen_date date, bits bigint"
)
_BITMAP_KEY = [*TOPIC_PARTITION_KEY, "seen_date", "block"]


def build_position_bitmaps(log: DataFrame) -> DataFrame:
    """Encode the positions in ``log`` as bitmaps."""
    return merge(
        _with_bitmap_key(log).withColumn("bits", offset_bitmask(F.col("msg_offset")))
    )


def merge(seen: DataFrame) -> DataFrame:
    return seen.groupBy(*_BITMAP_KEY).agg(F.bit_or("bits").alias("bits"))


def with_seen_bits(
    bitmaps: DataFrame, read_seen_bitmaps: Callable[[Collection[date]], DataFrame]
) -> DataFrame:
    """Add ``seen_before``, the subset of each bitmap's ``bits`` that was already consumed.

    ``bitmaps`` comes from ``build_position_bitmaps``. Only its dates are scanned and only its keys
    are shuffled. It is used three times, so cache it to avoid rereading the underlying log.
    """
    seen = skew.bloom_prefilter(
        read_seen_bitmaps(collect_distinct_dates(bitmaps, "seen_date")),
        bitmaps,
        _BITMAP_KEY,
    )
    joined = bitmaps.join(
        seen.withColumnRenamed("bits", "seen_before"), _BITMAP_KEY, "left"
    )
    return joined.withColumn("seen_before", F.expr("bits & coalesce(seen_before, 0)"))


def get_unseen_bitmaps(compared_bitmaps: DataFrame) -> DataFrame:
    """Return bitmaps of the previously unseen positions in the output of ``with_seen_bits``."""
    return compared_bitmaps.selectExpr(
        *_BITMAP_KEY, "bits & ~seen_before AS bits"
    ).filter("bits <> 0")


def flag_new_records(
    log: DataFrame,
    compared_bitmaps: DataFrame,
    duplicate_block_count: int | None = None,
) -> DataFrame:
    """Add ``is_new``, which is true if the record's position has not been seen before.

    If ``duplicate_block_count`` is given and within the broadcast threshold, the blocks containing
    duplicates are broadcast to avoid shuffling ``log``.
    """
    duplicate_blocks = compared_bitmaps.filter("seen_before <> 0").drop("bits")
    if (
        duplicate_block_count is not None
        and duplicate_block_count <= skew.BROADCAST_ROWS
    ):
        duplicate_blocks = F.broadcast(duplicate_blocks)
    is_new = ~holds(F.col("seen_before"), F.col("msg_offset"))
    return (
        _with_bitmap_key(log)
        .join(duplicate_blocks, _BITMAP_KEY, "left")
        .select(*log.columns, is_new.alias("is_new"))
    )


def _with_bitmap_key(log: DataFrame) -> DataFrame:
    return log.withColumns(
        {"seen_date": utc_date("received_at"), "block": block_index("msg_offset")}
    )
