"""Approximate the most frequent items (heavy hitters) with a fixed-size sketch.

Uses the mergeable form of the Misra-Gries summary; see Agarwal et al., "Mergeable Summaries"
(2012). A counter never overcounts, and undercounts by at most ``total_lines / (counters + 1)``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.numbers import sum_or_zero
from receiptflow.operators.receipts import is_countable
from receiptflow.sinks.ledger import ChangeSet, TableSpec, additive_upsert_table
from receiptflow.streaming.incremental import IncrementalJob


class HeavyItems(IncrementalJob):
    """Maintain approximate counts for up to ``counters`` items from a stream of typed receipts."""

    tables = {
        "counters": TableSpec("item_id bigint, approx_lines bigint"),
        "tally": additive_upsert_table("total_lines bigint, max_undercount bigint", []),
    }

    def __init__(self, spark: SparkSession, path: str, counters: int = 1024):
        super().__init__(spark, path)
        self.counters = counters

    def prepare(self, df: DataFrame) -> DataFrame:
        item_ids = F.explode("items.item_id").alias("item_id")
        return df.filter(is_countable()).select(item_ids).dropna()

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("item_id").agg(F.count("*").alias("approx_lines"))

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        line_count = F.col("approx_lines")
        merged_df = (
            batch_df.unionByName(self.read("counters"))
            .groupBy("item_id")
            .agg(F.sum(line_count).alias("approx_lines"))
        )
        top_evicted_row = (
            merged_df.orderBy(line_count.desc()).offset(self.counters).first()
        )
        decrement = top_evicted_row.approx_lines if top_evicted_row else 0
        counters_df = merged_df.filter(line_count > decrement).withColumn(
            "approx_lines", line_count - decrement
        )
        stats_df = batch_df.agg(
            sum_or_zero(line_count).alias("total_lines"),
            F.lit(decrement).alias("max_undercount"),
        )
        return ChangeSet(replace={"counters": counters_df}, append={"tally": stats_df})

    def items(self, min_share: Fraction = Fraction(1, 200)) -> DataFrame:
        """Return tracked items whose upper-bound count is at least ``min_share`` of all lines."""
        total_lines, max_undercount = self.read("tally").first() or (0, 0)
        upper_bound = F.col("approx_lines") + max_undercount
        return (
            self.read("counters")
            .filter(
                upper_bound * min_share.denominator >= total_lines * min_share.numerator
            )
            .withColumn("total_lines", F.lit(total_lines).cast("bigint"))
        )
