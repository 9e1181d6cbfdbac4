"""Feed health metrics per partition and day: volume, redeliveries and invalid or empty messages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.dates import utc_date
from receiptflow.functions.numbers import sum_or_zero
from receiptflow.operators import seen_positions
from receiptflow.operators.messages import decode_messages
from receiptflow.schemas import TOPIC_PARTITION_KEY, POSITION_KEY
from receiptflow.sinks.ledger import ChangeSet, TableSpec, additive_upsert_table
from receiptflow.streaming.incremental import IncrementalJob


class FeedHealth(IncrementalJob):
    """Track feed metrics. ``row_count`` includes redeliveries; the others are deduplicated."""

    tables = {
        "health": additive_upsert_table(
            """topic string, partition_id bigint, received_date date, row_count bigint,
            message_count bigint, invalid_count bigint, empty_count bigint, value_bytes bigint""",
            [*TOPIC_PARTITION_KEY, "received_date"],
        ),
        "seen": TableSpec(
            seen_positions.BITMAP_SCHEMA, seen_positions.merge, by_date="seen_date"
        ),
    }

    def prepare(self, df: DataFrame) -> DataFrame:
        size_bytes = F.octet_length("msg_value").alias("size")
        return decode_messages(df).select(
            *POSITION_KEY, "received_at", "has_items", size_bytes
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(batch_df.columns).agg(F.count("*").alias("deliveries"))

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        is_new = F.col("is_new")
        has_items = F.col("has_items")
        bitmaps_df = self.once(seen_positions.build_position_bitmaps(batch_df))
        seen_bits_df = seen_positions.with_seen_bits(
            bitmaps_df, partial(self.read, "seen")
        )
        health_df = (
            seen_positions.flag_new_records(batch_df, seen_bits_df)
            .groupBy(
                *TOPIC_PARTITION_KEY, utc_date("received_at").alias("received_date")
            )
            .agg(
                F.sum("deliveries").alias("row_count"),
                F.count_if(is_new).alias("message_count"),
                F.count_if(is_new & has_items.isNull()).alias("invalid_count"),
                F.count_if(is_new & ~has_items).alias("empty_count"),
                sum_or_zero(F.when(is_new, F.col("size"))).alias("value_bytes"),
            )
        )
        return ChangeSet(append={"health": health_df, "seen": bitmaps_df})

    def health(self) -> DataFrame:
        return self.read("health")
