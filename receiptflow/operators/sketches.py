"""Approximate aggregates using sketches whose size is independent of the number of receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.dates import utc_date
from receiptflow.operators.receipts import filter_countable_receipts

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_customer_sketches(
    receipts: DataFrame, log2_buckets: int = 13
) -> DataFrame:
    """Build a HyperLogLog sketch of customers per store and date.

    At the default precision, a sketch takes at most 8 KB and has a standard error of about 1.2%.
    """
    return (
        receipts.dropna(subset=["store_id", "customer_id"])
        .groupBy("store_id", utc_date("received_at").alias("sale_date"))
        .agg(
            F.count("*").alias("receipt_count"),
            F.hll_sketch_agg("customer_id", log2_buckets).alias("customers"),
        )
    )


def estimate_monthly_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month by merging the daily sketches."""
    return sketches.groupBy(
        "store_id", F.trunc("sale_date", "month").alias("month_start")
    ).agg(
        F.sum("receipt_count").alias("receipt_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def estimate_receipt_quantiles(receipts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 receipt amounts per store, with rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    return (
        filter_countable_receipts(receipts)
        .groupBy("store_id")
        .agg(F.count("*").alias("receipt_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
