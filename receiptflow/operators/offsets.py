"""Offset tracking: consumer lag, resume positions and gaps in the log.

``offsets`` has one row per topic and partition, with ``next_offset``: the first offset not yet
consumed. A missing or null value means that nothing was consumed. Partitions can be arbitrarily
skewed, so no operator here groups or sorts a whole partition's records in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.functions.dates import utc_date
from receiptflow.functions.numbers import sum_or_zero
from receiptflow.functions.offset_bits import (
    offset_bitmask,
    block_index,
    block_start,
    holds,
    bitmap_to_offsets,
)
from receiptflow.operators.calendar import distinct_dates_array
from receiptflow.operators.messages import subscribe
from receiptflow.operators.skew import (
    assign_range_buckets,
    join_lookup,
    with_preceding_aggregate,
)
from receiptflow.schemas import TOPIC_PARTITION_KEY, POSITION_KEY
from receiptflow.workspace import materialize

# Up to this many partitions, offsets become a pushdown filter for file scans; above it, a join.
FILTERED_PARTITIONS = 256
_BLOCK_KEY_COLUMNS = [*TOPIC_PARTITION_KEY, "block"]


def flag_pending(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``pending``: whether a consumer at ``offsets`` still has to read the record."""
    joined = join_lookup(
        log,
        offsets.select(*TOPIC_PARTITION_KEY, "next_offset"),
        TOPIC_PARTITION_KEY,
        "left",
    )
    is_pending = F.isnull("next_offset") | (F.col("msg_offset") >= F.col("next_offset"))
    return joined.select(*log.columns, is_pending.alias("pending"))


def filter_pending(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records not yet consumed. Supports streaming."""
    if (is_consumed := _consumed_predicate(offsets)) is not None:
        return log.filter(~is_consumed)
    return flag_pending(log, offsets).filter("pending").drop("pending")


def filter_consumed(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records already consumed. Supports streaming."""
    if (is_consumed := _consumed_predicate(offsets)) is not None:
        return log.filter(is_consumed)
    return flag_pending(log, offsets).filter("NOT pending").drop("pending")


def _consumed_predicate(offsets: DataFrame) -> Column | None:
    """Build a predicate for consumed records from literal offsets; None if too many partitions."""

    def any_of(conditions: Sequence[Column]) -> Column:
        mid = len(conditions) // 2
        return (
            any_of(conditions[:mid]) | any_of(conditions[mid:])
            if mid
            else conditions[0]
        )

    non_null_offsets = offsets.select(*TOPIC_PARTITION_KEY, "next_offset").dropna()
    offset_rows = non_null_offsets.orderBy(TOPIC_PARTITION_KEY).take(
        FILTERED_PARTITIONS + 1
    )
    if len(offset_rows) > FILTERED_PARTITIONS:
        return None
    partition_predicates = [
        (F.col("topic") == topic)
        & F.expr(f"partition_id = {partition} AND msg_offset < {offset}")
        for topic, partition, offset in offset_rows
    ]
    return any_of(partition_predicates or [F.lit(False)])


def end_offsets(log: DataFrame) -> DataFrame:
    """Return the offsets of a consumer that has read all of ``log``."""
    return log.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def resume_positions(
    offsets: DataFrame, log: DataFrame, topics: Sequence[str] | None
) -> DataFrame:
    """Return each subscribed partition's resume offset and whether it is within the log's range."""
    offset = F.col("msg_offset")
    stored_offset = F.col("next_offset")
    offset_bounds = (
        subscribe(log, topics)
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            F.min(offset).alias("first_offset"), (F.max(offset) + 1).alias("end_offset")
        )
    )
    status = (
        F.when(stored_offset.isNull(), "new")
        .when(F.isnull("first_offset"), "no_messages")
        .when(stored_offset < F.col("first_offset"), "expired")
        .when(stored_offset > F.col("end_offset"), "ahead")
        .otherwise("ok")
    )
    return (
        subscribe(offsets, topics)
        .join(offset_bounds, TOPIC_PARTITION_KEY, "full")
        .withColumns(
            {"start_offset": F.coalesce(stored_offset, F.lit(0)), "status": status}
        )
        .select(
            *TOPIC_PARTITION_KEY, "start_offset", "first_offset", "end_offset", "status"
        )
    )


def offsets_to_json(positions: DataFrame) -> DataFrame:
    """Return one row with ``{"topic": {"partition": start_offset}}``, as Kafka sources expect."""

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    topic_offsets = positions.groupBy("topic").agg(
        collect_map("partition_id", "start_offset").alias("starts")
    )
    return topic_offsets.agg(
        F.to_json(collect_map("topic", "starts")).alias("document")
    )


def compute_consumer_lag(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute each partition's offset lag, pending message count and oldest pending timestamp."""
    is_pending = F.col("pending")
    offset = F.col("msg_offset")
    backlog = (
        flag_pending(log.select(*POSITION_KEY, "received_at"), offsets)
        .groupBy(*TOPIC_PARTITION_KEY, block_index(offset))
        .agg(
            F.max(offset).alias("last_offset"),
            F.bit_or(F.when(is_pending, offset_bitmask(offset))).alias("bits"),
            F.min(F.when(is_pending, F.col("received_at"))).alias("oldest"),
        )
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(F.bit_count("bits")).alias("pending_count"),
            F.min("oldest").alias("oldest_pending_at"),
        )
    )
    return offsets.join(backlog, TOPIC_PARTITION_KEY, "full").select(
        *TOPIC_PARTITION_KEY,
        "next_offset",
        "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("offset_lag"),
        F.coalesce("pending_count", F.lit(0)).alias("pending_count"),
        "oldest_pending_at",
    )


def build_offset_bitmaps(log: DataFrame) -> DataFrame:
    """Encode the offsets in ``log`` as one bitmap, ``bits``, per partition and ``block``."""
    return log.groupBy(
        *TOPIC_PARTITION_KEY, block_index("msg_offset").alias("block")
    ).agg(F.bit_or(offset_bitmask(F.col("msg_offset"))).alias("bits"))


def gaps(log: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between existing records.

    Only the offsets that start or end a contiguous run within a block are sorted.
    """
    bits = F.col("bits")
    offset = F.col("until_offset")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    run_ends = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    run_boundaries = (
        build_offset_bitmaps(log)
        .withColumn(
            "until_offset",
            F.explode(
                bitmap_to_offsets(F.col("block"), run_starts.bitwiseOR(run_ends))
            ),
        )
        .select(
            *TOPIC_PARTITION_KEY, offset, holds(run_starts, offset).alias("starts_run")
        )
    )
    bucketed = assign_range_buckets(
        run_boundaries, [*TOPIC_PARTITION_KEY, "until_offset"]
    )
    return (
        with_preceding_aggregate(
            bucketed,
            "previous",
            F.max,
            offset,
            keys=TOPIC_PARTITION_KEY,
            order=["until_offset"],
        )
        .withColumn("from_offset", F.col("previous") + 1)
        .filter(F.col("starts_run") & (F.col("from_offset") < offset))
        .select(*TOPIC_PARTITION_KEY, "from_offset", offset)
        .withColumn("missing_count", offset - F.col("from_offset"))
    )


def rewind_points(log: DataFrame) -> DataFrame:
    """Return the rewind offset and number of messages to replay for each date and partition."""
    start_offsets = materialize(_start_offsets_by_date(log), "rewind-points")
    return start_offsets.join(
        _count_messages_from_offsets(log, start_offsets),
        [*TOPIC_PARTITION_KEY, "start_offset"],
        "left",
    ).select(
        "from_date",
        *TOPIC_PARTITION_KEY,
        "start_offset",
        F.coalesce("message_count", F.lit(0)).alias("replay_count"),
    )


def _start_offsets_by_date(log: DataFrame) -> DataFrame:
    daily_bounds = log.groupBy(
        *TOPIC_PARTITION_KEY, utc_date("received_at").alias("from_date")
    ).agg(F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest"))
    # Add the partition's end offset to every date, as a fallback if nothing arrived on or after it.
    partition_ends = (
        daily_bounds.groupBy(*TOPIC_PARTITION_KEY)
        .agg((F.max("highest") + 1).alias("lowest"))
        .withColumn("dates", distinct_dates_array(daily_bounds, F.col("from_date")))
        .select(*TOPIC_PARTITION_KEY, F.explode("dates").alias("from_date"), "lowest")
    )
    date_desc_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy(
        F.desc("from_date")
    )
    return (
        partition_ends.unionByName(daily_bounds.drop("highest"))
        .select(
            "from_date",
            *TOPIC_PARTITION_KEY,
            F.min("lowest").over(date_desc_window).alias("start_offset"),
        )
        .distinct()
    )


def _count_messages_from_offsets(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Count the messages at or after each ``start_offset`` that exists in the log."""
    start_offset_sets = start_offsets.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.collect_set("start_offset").alias("marks")
    )
    block, bits = F.col("block"), F.col("bits")
    # Count each block as a whole unless it contains a start offset.
    has_start_offset = F.exists("marks", lambda start: block_index(start) == block)
    per_offset_counts = F.transform(
        bitmap_to_offsets(block, bits), lambda offset: F.struct(offset, F.lit(1))
    )
    per_block_counts = F.array(F.struct(block_start(block), F.bit_count(bits)))
    counts_schema = "array<struct<at: bigint, n: int>>"
    counts = F.when(has_start_offset, per_offset_counts.cast(counts_schema)).otherwise(
        per_block_counts.cast(counts_schema)
    )
    nearest_start = F.array_max(F.filter("marks", lambda start: start <= F.col("at")))
    offset_desc_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy(
        F.desc("start_offset")
    )
    return (
        join_lookup(
            build_offset_bitmaps(log),
            start_offset_sets,
            TOPIC_PARTITION_KEY,
            lookup_size=start_offsets.count(),
        )
        .select(*TOPIC_PARTITION_KEY, "marks", F.inline(counts))
        .groupBy(*TOPIC_PARTITION_KEY, nearest_start.alias("start_offset"))
        .agg(sum_or_zero("n").alias("n"))
        .select(
            *TOPIC_PARTITION_KEY,
            "start_offset",
            F.sum("n").over(offset_desc_window).alias("message_count"),
        )
    )
