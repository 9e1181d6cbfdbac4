"""A date-partitioned archive of the topics with a typed, nested schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.dates import utc_date
from receiptflow.functions.numbers import sum_or_zero
from receiptflow.functions.receipts import sum_of_prices
from receiptflow.schemas import RECEIPTS_SCHEMA
from receiptflow.sinks.consumer_target import ConsumerTarget
from receiptflow.sinks.ledger import TableSpec


class ReceiptArchive(ConsumerTarget):
    """Exactly-once sink that archives valid messages as receipts and quarantines the rest."""

    tables = {
        "receipts": TableSpec(
            f"topic string, partition_id bigint, msg_offset bigint, {RECEIPTS_SCHEMA}, sale_date date",
            by_date="sale_date",
        ),
        **ConsumerTarget.tables,
    }
    needed_columns = ("receipt_id", "customer_id", "items", "created_at")

    def results(self, receipts_df: DataFrame) -> Mapping[str, DataFrame]:
        return {
            "receipts": receipts_df.withColumn("sale_date", utc_date("received_at"))
        }

    def receipts(self) -> DataFrame:
        return self.read("receipts")

    def daily_summary(self) -> DataFrame:
        """Read the archive and quarantine tables and summarize their contents by date."""
        archived_df = self.receipts().select("sale_date", "items")
        rejected_df = self.quarantine().select(
            utc_date("received_at").alias("sale_date"), "reason"
        )
        return (
            archived_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("sale_date")
            .agg(
                F.count_if(F.col("reason").isNull()).alias("receipt_count"),
                sum_or_zero(F.array_size("items.total_price_paid")).alias("item_count"),
                sum_or_zero(sum_of_prices("items.total_price_paid")).alias(
                    "total_sales_price"
                ),
                F.count("reason").alias("quarantined_count"),
            )
        )
