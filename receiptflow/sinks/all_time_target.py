"""All-time store totals, bootstrapped with historical sales that the log no longer retains."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.numbers import sum_or_zero
from receiptflow.operators.totals import compute_store_totals
from receiptflow.sinks.consumer_target import ConsumerTarget, to_progress_rows
from receiptflow.sinks.ledger import ChangeSet, additive_upsert_table


class AllTimeTarget(ConsumerTarget):
    """Sink that adds consumed sales to each store's opening total, counting each message once."""

    tables = {
        "totals": additive_upsert_table(
            "store_id bigint, opening_total double, total_sales_price double",
            ["store_id"],
        ),
        **ConsumerTarget.tables,
    }
    needed_columns = ("has_items",)

    def open_with(
        self, daily_totals_df: DataFrame, stored_offsets_df: DataFrame
    ) -> None:
        """Bootstrap from daily totals and the offsets they cover. This is a no-op on restart."""
        self.create()
        base_manifest = self.manifest()
        if self.has_data("totals"):
            return
        opening_total = sum_or_zero("total_sales_price")
        opening_totals_df = daily_totals_df.groupBy("store_id").agg(
            opening_total.alias("opening_total"),
            opening_total.alias("total_sales_price"),
        )
        appends = {
            "totals": opening_totals_df,
            "offsets": to_progress_rows(stored_offsets_df),
        }
        self.commit(ChangeSet(append=appends), based_on=base_manifest)

    def results(self, receipts_df: DataFrame) -> Mapping[str, DataFrame]:
        return {
            "totals": compute_store_totals(receipts_df).withColumn(
                "opening_total", F.lit(0.0)
            )
        }

    def totals(self) -> DataFrame:
        return self.read("totals")
