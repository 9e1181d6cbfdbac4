"""Running activity profiles per store, maintained in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.operators.messages import decode_messages, is_valid
from receiptflow.operators.totals import total
from receiptflow.sinks.ledger import (
    ChangeSet,
    TransactionalStore,
    replacing_upsert_table,
)
from receiptflow.streaming.incremental import get_unapplied_batch_key
from receiptflow.streaming.job import RunningJob, start_stateful_foreach_batch


def summarize_store_activity(sales_df: DataFrame) -> DataFrame:
    """Aggregate receipt statistics per store, breaking latest-receipt ties by highest amount."""
    return sales_df.groupBy("store_id").agg(
        F.count("*").alias("receipt_count"),
        total(),
        F.max("amount").alias("largest_receipt"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.max(F.struct("received_at", "amount"))["amount"].alias("last_receipt"),
    )


class StoreActivity(TransactionalStore):
    """Maintain store profiles and their state under one path. Redeliveries are not deduplicated.

    Each batch emits only the profiles it changed. These are upserted by ``store_id``, so replaying
    a batch is idempotent.
    """

    tables = {
        "profiles": replacing_upsert_table(
            """store_id bigint, receipt_count bigint, total_sales_price double,
            largest_receipt double, first_seen timestamp, last_seen timestamp,
            last_receipt double""",
            ["store_id"],
            newest_by="receipt_count",
        )
    }

    def start(
        self, stream_df: DataFrame, *, interval_seconds: float = 30, drain: bool = False
    ) -> RunningJob:
        def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
            # Write replayed batches too, as Spark only saves state when the batch is evaluated.
            batch_key = get_unapplied_batch_key(self, batch_id)
            self.commit(ChangeSet(append={"profiles": batch_df}), batch=batch_key)

        self.create()
        profiles_df = summarize_store_activity(
            decode_messages(stream_df).filter(is_valid())
        )
        return start_stateful_foreach_batch(
            profiles_df, upsert_profiles, self.checkpoint(), interval_seconds, drain
        )

    def profiles(self) -> DataFrame:
        return self.read("profiles")
