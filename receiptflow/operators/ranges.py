"""Match the offset ranges of recorded batches to messages, and compute their effect on the totals.

A range covers ``from_offset`` (inclusive) to ``until_offset`` (exclusive). Ranges may overlap, be
empty or reversed, and span gaps of any width. They are equi-joined to messages on blocks of 64
offsets, which avoids hot join keys regardless of partition or range size.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.functions.dates import interval_index, utc_date
from receiptflow.functions.numbers import sum_or_zero
from receiptflow.functions.offset_bits import BLOCK_SIZE, block_index, block_start
from receiptflow.operators.messages import (
    decode_messages,
    deduplicate_messages,
    deduplicate_sales,
    is_valid,
)
from receiptflow.operators.offsets import filter_consumed
from receiptflow.operators.skew import RANGE_BUCKET_COLUMN, with_preceding_aggregate
from receiptflow.operators.totals import daily_totals
from receiptflow.schemas import TOPIC_PARTITION_KEY, POSITION_KEY

TRANSACTION_KEY_COLUMNS = ["batch_time", *TOPIC_PARTITION_KEY]

_BLOCK_KEY_COLUMNS = [*TOPIC_PARTITION_KEY, "block"]
# A range is split into at most about 2**5 cells. Wider ranges use coarser cells.
_CELL_BITS = 5


def join_messages_to_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one row per range and message that it covers, with the value's size in bytes."""
    messages = deduplicate_messages(
        log, F.octet_length("msg_value").alias("value_bytes")
    )
    return _join_to_ranges(messages, _pieces(ranges, log)).select(
        "batch_time", *POSITION_KEY, "value_bytes"
    )


def compute_transaction_amounts(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the ``amount`` that each range adds to each store's daily total."""
    sales = deduplicate_sales(decode_messages(log, store_id_type="int"))
    return (
        _join_to_ranges(sales, _pieces(ranges, log))
        .groupBy(*TRANSACTION_KEY_COLUMNS, "store_id")
        .agg(F.sum("amount").alias("amount"))
    )


def ordered_upserts(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each range's upserts as contiguous rows, numbered by ascending store id.

    Transactions that lock their rows in the same order cannot deadlock.
    """
    write_no = F.row_number().over(
        Window.partitionBy(*TRANSACTION_KEY_COLUMNS).orderBy("store_id")
    )
    return (
        compute_transaction_amounts(log, ranges)
        .withColumns({"write_no": write_no, "sale_date": utc_date("batch_time")})
        .select(*TRANSACTION_KEY_COLUMNS, "write_no", "store_id", "sale_date", "amount")
        .sortWithinPartitions(*TRANSACTION_KEY_COLUMNS, "store_id")
    )


def upsert_counts(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count each batch's offset upserts, totals upserts and distinct stores."""
    valid_messages = decode_messages(log, store_id_type="int").filter(is_valid())
    totals_upserts = (
        _join_to_ranges(
            deduplicate_messages(valid_messages, "store_id"), _pieces(ranges, log)
        )
        .select(*TRANSACTION_KEY_COLUMNS, "store_id")
        .distinct()
        .groupBy("batch_time")
        .agg(
            F.count("*").alias("total_upserts"),
            F.count_distinct("store_id").alias("store_count"),
        )
    )
    offset_upserts = ranges.groupBy("batch_time").agg(
        F.count("*").alias("offset_upserts")
    )
    return offset_upserts.join(totals_upserts, "batch_time", "left").fillna(0)


def totals_by_first_read(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute daily totals, dating each sale by the first batch that read it."""
    sales = deduplicate_sales(decode_messages(log, store_id_type="int"))
    consumed_sales = _with_read_counts(sales, _pieces(ranges, log)).filter(
        F.col("reads") > 0
    )
    return daily_totals(consumed_sales, utc_date("first_read_at"))


def audit_delivery(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Report skipped and replayed sales per store, below each partition's highest range end."""
    max_offsets = ranges.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.max("until_offset").alias("next_offset")
    )
    expected_sales = deduplicate_sales(
        decode_messages(filter_consumed(log, max_offsets))
    )
    is_lost = F.col("reads") == 0
    duplicate_reads = F.when(F.col("reads") > 1, F.col("reads") - 1)
    return (
        _with_read_counts(expected_sales, _pieces(ranges, log))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("due_count"),
            F.count_if(is_lost).alias("lost_count"),
            sum_or_zero(F.when(is_lost, F.col("amount"))).alias("lost_sales"),
            sum_or_zero(duplicate_reads).alias("extra_count"),
            sum_or_zero(duplicate_reads * F.col("amount")).alias("extra_sales"),
        )
    )


def find_range_discontinuities(ranges: DataFrame) -> DataFrame:
    """Find the ranges that do not start where their partition's previous range ended."""
    ranges_with_previous = with_preceding_aggregate(
        ranges.withColumn(
            RANGE_BUCKET_COLUMN, interval_index("batch_time", timedelta(hours=1))
        ),
        "previous",
        F.max,
        F.struct("batch_time", "until_offset"),
        keys=TOPIC_PARTITION_KEY,
        order=["batch_time"],
    )
    offset_delta = F.col("from_offset") - F.col("previous.until_offset")
    return ranges_with_previous.filter(offset_delta != 0).select(
        *TOPIC_PARTITION_KEY,
        "batch_time",
        F.col("previous.until_offset").alias("previous_until"),
        "from_offset",
        F.when(offset_delta > 0, "skip").otherwise("replay").alias("kind"),
        F.abs(offset_delta).alias("offset_count"),
    )


def get_last_written_offsets(ranges: DataFrame) -> DataFrame:
    """Return the end offset of each partition's latest range, even if an earlier one is higher."""
    latest_end = F.max_by("until_offset", "batch_time")
    return ranges.groupBy(*TOPIC_PARTITION_KEY).agg(latest_end.alias("next_offset"))


def _pieces(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Split ranges into one segment per ``block``, each with a ``first`` and a ``last`` offset.

    A narrow range is exploded into its blocks. A wide one is exploded into a few coarse cells and
    joined to the non-empty blocks, so the cost scales with message count rather than gap width.
    """

    def block_to_cell(block: Column) -> Column:
        return F.call_function("shiftright", block, F.col("shift"))

    first_block = block_index("first")
    last_block = block_index("last")
    non_empty_ranges = (
        ranges.filter(F.col("from_offset") < F.col("until_offset"))
        .withColumns({"first": F.col("from_offset"), "last": F.col("until_offset") - 1})
        .withColumn(
            "shift",
            (F.log2(last_block - first_block + 1) / _CELL_BITS).cast("int")
            * _CELL_BITS,
        )
    )
    cells = non_empty_ranges.withColumn(
        "cell",
        F.explode(F.sequence(block_to_cell(first_block), block_to_cell(last_block))),
    )
    segments = cells.filter(F.col("shift") == 0).withColumn("block", F.col("cell"))
    coarse_shifts = (
        non_empty_ranges.filter(F.col("shift") > 0)
        .agg(F.collect_set("shift"))
        .first()[0]
    )
    if coarse_shifts:
        non_empty_blocks = (
            log.select(*TOPIC_PARTITION_KEY, block_index("msg_offset").alias("block"))
            .distinct()
            .withColumn("shift", F.explode(F.lit(coarse_shifts)))
            .withColumn("cell", block_to_cell(F.col("block")))
        )
        coarse_cells = cells.filter(F.col("shift") > 0)
        segments = segments.unionByName(
            non_empty_blocks.join(coarse_cells, [*TOPIC_PARTITION_KEY, "shift", "cell"])
        )
    return segments.select(
        "batch_time",
        *_BLOCK_KEY_COLUMNS,
        F.greatest("first", block_start("block")).alias("first"),
        F.least("last", block_start("block") + (BLOCK_SIZE - 1)).alias("last"),
    )


def _join_to_ranges(
    messages: DataFrame, segments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each message to the range segments that contain its offset."""
    offset = F.col("msg_offset")
    join_conditions = [
        *(F.col(name) == F.col(f"range_{name}") for name in TOPIC_PARTITION_KEY),
        block_index(offset) == F.col("block"),
        offset.between(F.col("first"), F.col("last")),
    ]
    renamed = segments.withColumnsRenamed(
        {name: f"range_{name}" for name in TOPIC_PARTITION_KEY}
    )
    return messages.join(renamed, join_conditions, how)


def _with_read_counts(messages: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the number of ranges that read each message and the time of the first read.

    Identical segments are pre-aggregated, so repeated replays do not cause join fan-out.
    """
    segment_counts = segments.groupBy(*_BLOCK_KEY_COLUMNS, "first", "last").agg(
        F.count("*").alias("reads"), F.min("batch_time").alias("read_at")
    )
    # Also grouping by block preserves the join's partitioning, which avoids a shuffle.
    return (
        _join_to_ranges(messages, segment_counts, "left")
        .groupBy(block_index("msg_offset"), *messages.columns)
        .agg(
            sum_or_zero("reads").alias("reads"), F.min("read_at").alias("first_read_at")
        )
    )
