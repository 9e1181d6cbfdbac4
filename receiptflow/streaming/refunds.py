"""Match refund line items to their original purchases, retaining unmatched refunds."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.dates import DAY, utc_date
from receiptflow.operators.receipts import explode_line_items
from receiptflow.operators.refunds import PURCHASE_KEY, match_refunds
from receiptflow.operators.skew import bloom_prefilter
from receiptflow.sinks.ledger import ChangeSet, TableSpec
from receiptflow.streaming.incremental import IncrementalJob

_PURCHASE_KEY_SCHEMA = "store_id bigint, customer_id bigint, item_id bigint"
_REFUND_KEY = [*PURCHASE_KEY, "refunded_at"]


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_REFUND_KEY).agg(
        F.max("purchased_at").alias("purchased_at")
    )


def _to_match_input(
    df: DataFrame, timestamp_col: str, is_purchase: Column
) -> DataFrame:
    return df.select(
        *PURCHASE_KEY,
        F.col(timestamp_col).alias("at"),
        is_purchase.alias("is_purchase"),
    )


class RefundMatches(IncrementalJob):
    """Match refunds to purchases in a stream of typed receipts that may arrive out of order.

    Each batch matches its own refunds and rematches stored refunds that its purchases could
    precede, so late-arriving purchases are still found. A stream-stream join would need a
    watermark and would pair every refund with every purchase for a hot key. Stored purchases are
    read only for the lookback window of the batch's refunds, and skipped if it has no refunds.
    """

    tables = {
        "purchases": TableSpec(
            f"{_PURCHASE_KEY_SCHEMA}, purchased_at timestamp, day date", by_date="day"
        ),
        "refunds": TableSpec(
            f"{_PURCHASE_KEY_SCHEMA}, refunded_at timestamp, refund_amount double, day date",
            by_date="day",
        ),
        "matches": TableSpec(
            f"{_PURCHASE_KEY_SCHEMA}, refunded_at timestamp, purchased_at timestamp",
            _get_latest_matches,
        ),
    }

    def __init__(
        self, spark: SparkSession, path: str, max_age: timedelta = timedelta(hours=720)
    ):
        super().__init__(spark, path)
        self.max_age = max_age

    def prepare(self, df: DataFrame) -> DataFrame:
        day = utc_date("received_at").alias("day")
        return explode_line_items(df).select(
            *PURCHASE_KEY, "received_at", "total_price_paid", day
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        price_paid = F.col("total_price_paid")
        purchases_df = (
            batch_df.filter(price_paid > 0)
            .withColumnRenamed("received_at", "purchased_at")
            .dropna()
        )
        refunds_df = batch_df.filter(price_paid < 0).withColumnRenamed(
            "received_at", "refunded_at"
        )
        refunds_df = refunds_df.withColumn("refund_amount", -price_paid)
        purchase_dates, refund_dates = batch_df.agg(
            *(
                F.collect_set(F.when(condition, F.col("day")))
                for condition in (price_paid > 0, price_paid < 0)
            )
        ).first()
        stored_refunds_df = self.read("refunds", self._within_age(purchase_dates, DAY))
        candidate_refunds_df = bloom_prefilter(
            stored_refunds_df, purchases_df, PURCHASE_KEY
        )
        if self.has_data("refunds"):
            candidate_refunds_df = self.once(candidate_refunds_df)
        stored_purchases_df = self.read(
            "purchases", self._within_age(refund_dates, -DAY)
        )
        match_input_df = (
            _to_match_input(
                batch_df.filter(price_paid != 0), "received_at", price_paid > 0
            )
            .union(_to_match_input(candidate_refunds_df, "refunded_at", F.lit(False)))
            .union(_to_match_input(stored_purchases_df, "purchased_at", F.lit(True)))
        )
        matches_df = match_refunds(match_input_df, self.max_age, self.once)
        return ChangeSet(
            append={
                "purchases": purchases_df,
                "refunds": refunds_df,
                "matches": matches_df,
            }
        )

    def refunds(self) -> DataFrame:
        """Return all refund line items; ``purchased_at`` is null for unmatched refunds."""
        joined_df = self.read("refunds").join(self.read("matches"), _REFUND_KEY, "left")
        return joined_df.select(*_REFUND_KEY, "refund_amount", "purchased_at")

    def _within_age(self, dates: Iterable[date], step: timedelta) -> set[date]:
        max_age_days = -(-self.max_age // DAY)
        return {
            day + offset * step for day in dates for offset in range(max_age_days + 1)
        }
