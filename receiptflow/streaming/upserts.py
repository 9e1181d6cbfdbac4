"""Idempotent additive upserts from a stream of transactions that may contain retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.operators.calendar import collect_distinct_dates
from receiptflow.operators.skew import bloom_prefilter
from receiptflow.operators.totals import filter_finite_amounts, total
from receiptflow.schemas import (
    STORE_DAY_KEY,
    STORE_DAY_TOTALS_SCHEMA,
    TOTAL_DELTAS_SCHEMA,
)
from receiptflow.sinks.ledger import ChangeSet, TableSpec, additive_upsert_table
from receiptflow.streaming.incremental import IncrementalJob

_DELTA_KEY = ["txn_id", "store_id"]


class IdempotentUpserts(IncrementalJob):
    """Maintain daily totals, applying each transaction once per store however late it is retried.

    Applied deltas are committed atomically with the totals. A retry has the same date as the
    original, so a batch is deduplicated only against the applied deltas for its own dates.
    """

    tables = {
        "totals": additive_upsert_table(STORE_DAY_TOTALS_SCHEMA, STORE_DAY_KEY),
        "applied": TableSpec(TOTAL_DELTAS_SCHEMA, by_date="sale_date"),
    }

    def open_with(self, initial_totals_df: DataFrame) -> None:
        """Seed the totals table. This is a no-op if it already has data, such as on a restart."""
        self.create()
        if not self.has_data("totals"):
            self.commit(ChangeSet(append={"totals": initial_totals_df}))

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_finite_amounts(df)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        applied_df = bloom_prefilter(
            self.read("applied", collect_distinct_dates(batch_df, "sale_date")),
            batch_df,
            _DELTA_KEY,
        )
        new_deltas_df = self.once(batch_df.join(applied_df, _DELTA_KEY, "left_anti"))
        return ChangeSet(
            append={
                "totals": new_deltas_df.groupBy(*STORE_DAY_KEY).agg(total()),
                "applied": new_deltas_df,
            }
        )

    def totals(self) -> DataFrame:
        return self.read("totals")

    def changed_rows(self, initial_totals_df: DataFrame) -> DataFrame:
        """Return each upserted row with its total in ``initial_totals_df`` and its current total."""
        delta_counts_df = (
            self.read("applied")
            .groupBy(*STORE_DAY_KEY)
            .agg(F.count("*").alias("delta_count"))
        )
        old_totals_df = initial_totals_df.select(
            *STORE_DAY_KEY,
            F.col("total_sales_price").alias("old_total"),
            F.lit(True).alias("stored")
        )
        return (
            delta_counts_df.join(self.totals(), STORE_DAY_KEY)
            .join(old_totals_df, STORE_DAY_KEY, "left")
            .withColumn("inserted", F.isnull("stored"))
            .select(
                *STORE_DAY_KEY,
                "inserted",
                "old_total",
                "delta_count",
                "total_sales_price"
            )
        )
