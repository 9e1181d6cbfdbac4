"""Per-store totals over tumbling and sliding windows. Redeliveries are not deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.dates import interval_start, shift_timestamp
from receiptflow.operators.messages import decode_messages, is_valid
from receiptflow.operators.totals import compute_counts_and_totals
from receiptflow.schemas import POSITION_KEY
from receiptflow.sinks.ledger import ChangeSet, TableSpec, add_up, additive_upsert_table
from receiptflow.streaming.incremental import IncrementalJob

HOUR = timedelta(hours=1)

_MEASURES_SCHEMA = "receipt_count bigint, total_sales_price double"


class HourlySales(IncrementalJob):
    """Aggregate hourly totals by event time, routing late records to a side table.

    Lateness compares each record's event time with its arrival time, so it is independent of batch
    boundaries. If the point-of-sale timestamp is missing or after arrival, arrival time is used.
    """

    tables = {
        "hours": additive_upsert_table(
            f"store_id bigint, hour_start timestamp, {_MEASURES_SCHEMA}",
            ["store_id", "hour_start"],
        ),
        "late": TableSpec(
            """topic string, partition_id bigint, msg_offset bigint, created_at timestamp,
            received_at timestamp, store_id bigint, amount double, msg_value binary"""
        ),
    }

    def __init__(self, spark: SparkSession, path: str, max_delay: timedelta = 6 * HOUR):
        super().__init__(spark, path)
        self.max_delay = max_delay

    def prepare(self, df: DataFrame) -> DataFrame:
        event_time = F.least("created_at", "received_at")
        is_late = F.col("received_at") > shift_timestamp(event_time, self.max_delay)
        record_details = F.struct(
            *POSITION_KEY, "created_at", "received_at", "msg_value"
        )
        return (
            decode_messages(df)
            .filter(is_valid() | is_late)
            .select(
                "store_id",
                "amount",
                interval_start(event_time, HOUR).alias("hour_start"),
                F.when(is_late, record_details).alias("late"),
            )
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        hourly_totals_df = compute_counts_and_totals(
            batch_df.filter(F.isnull("late")), "store_id", "hour_start"
        )
        late_df = batch_df.filter(F.isnotnull("late")).select(
            "late.*", "store_id", "amount"
        )
        return ChangeSet(append={"hours": hourly_totals_df, "late": late_df})

    def totals(self) -> DataFrame:
        return self.read("hours")

    def late_records(self) -> DataFrame:
        return self.read("late")


class SlidingSales(IncrementalJob):
    """Aggregate totals over sliding windows of arrival time.

    Each receipt is aggregated into one pane of length ``slide``, and panes are combined into
    windows on read. Overlapping windows therefore duplicate partial aggregates, not raw receipts.
    """

    tables = {
        "panes": additive_upsert_table(
            f"store_id bigint, pane_start timestamp, {_MEASURES_SCHEMA}",
            ["store_id", "pane_start"],
        )
    }

    def __init__(self, spark: SparkSession, path: str, slide: timedelta = HOUR / 4):
        super().__init__(spark, path)
        self.slide = slide

    def prepare(self, df: DataFrame) -> DataFrame:
        pane_start = interval_start("received_at", self.slide).alias("pane_start")
        return (
            decode_messages(df)
            .filter(is_valid())
            .select("store_id", pane_start, "amount")
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return compute_counts_and_totals(batch_df, "store_id", "pane_start")

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        return ChangeSet(append={"panes": batch_df})

    def totals(self, window_duration: timedelta = HOUR) -> DataFrame:
        """Return totals for all non-empty windows of ``window_duration``, including open ones."""
        if window_duration % self.slide:
            raise ValueError("a window's length must be a multiple of the slide")
        durations = [
            f"{duration.total_seconds():.0f} seconds"
            for duration in (window_duration, self.slide)
        ]
        window = F.window("pane_start", *durations)
        panes_df = self.read("panes").withColumn("window_start", window["start"])
        return add_up(panes_df.drop("pane_start"), ["store_id", "window_start"])
