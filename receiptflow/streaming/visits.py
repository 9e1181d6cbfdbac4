"""Sessionize receipts into visits per store and customer, using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.dates import utc_date
from receiptflow.operators import spells
from receiptflow.operators.calendar import collect_distinct_dates
from receiptflow.operators.receipts import filter_countable_receipts
from receiptflow.operators.skew import bloom_prefilter
from receiptflow.operators.totals import total
from receiptflow.sinks.ledger import ChangeSet, TableSpec, add_up
from receiptflow.streaming.incremental import IncrementalJob

_VISITOR_KEY = ["store_id", "customer_id"]
_VISITOR_DAY_KEY = [*_VISITOR_KEY, "visit_date"]


def _apply_retractions(visits: DataFrame) -> DataFrame:
    return add_up(visits, [*_VISITOR_DAY_KEY, "first_at", "last_at"]).filter(
        "receipt_count <> 0"
    )


class CustomerVisits(IncrementalJob):
    """Build visits from a stream of typed receipts that may arrive out of order.

    A new receipt can extend a stored visit or merge two. The old visits are retracted by appending
    them with negated measures, and the merged visit is appended in their place. Stored visits are
    split at midnight so that a batch reads only its own dates; the segments are merged on read.
    """

    tables = {
        "visits": TableSpec(
            """store_id bigint, customer_id bigint, first_at timestamp, last_at timestamp,
            receipt_count bigint, total_sales_price double, visit_date date""",
            _apply_retractions,
            by_date="visit_date",
        )
    }

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self.gap = gap

    def prepare(self, df: DataFrame) -> DataFrame:
        customer_receipts_df = filter_countable_receipts(df).filter(
            F.isnotnull("customer_id")
        )
        dated_df = customer_receipts_df.withColumn(
            "visit_date", utc_date("received_at")
        )
        return dated_df.select(*_VISITOR_DAY_KEY, "received_at", "amount")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        receipt_count = F.count("*").alias("receipt_count")
        return spells.preaggregate_sessions(
            batch_df, _VISITOR_DAY_KEY, self.gap, receipt_count, total()
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        stored_visits_df = bloom_prefilter(
            self.read("visits", collect_distinct_dates(batch_df, "visit_date")),
            batch_df,
            _VISITOR_DAY_KEY,
        )
        candidate_visits_df = self.once(
            stored_visits_df.join(batch_df, _VISITOR_DAY_KEY, "left_semi")
        )
        merged_df = spells.merge_sessions(
            batch_df.unionByName(candidate_visits_df), _VISITOR_DAY_KEY, self.gap
        )
        retractions_df = candidate_visits_df.withColumns(
            {name: -F.col(name) for name in ("receipt_count", "total_sales_price")}
        )
        return ChangeSet(
            append={"visits": _apply_retractions(merged_df.unionByName(retractions_df))}
        )

    def visits(self) -> DataFrame:
        """Return all visits, including those that are still open."""
        segments_df = self.read("visits").drop("visit_date")
        return spells.merge_sessions(
            segments_df, _VISITOR_KEY, self.gap
        ).withColumnsRenamed({"first_at": "visit_start", "last_at": "visit_end"})
