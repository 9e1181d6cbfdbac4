"""Customer analytics on the receipt archive: spend, distinct counts, segments and recommendations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.operators import sketches
from receiptflow.operators.calendar import time_span
from receiptflow.operators.receipt_reports import (
    summarize_customer_spend,
    build_retention_cohorts,
)
from receiptflow.operators.recommendations import recommend_items
from receiptflow.operators.segments import build_customer_features, segment_customers
from receiptflow.plans.common_sql import WITH_RECEIPTS
from receiptflow.sources.tables import read_table
from receiptflow.workspace import materialize


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's spend, frequency, recency and home store.

    The home store is where the customer has the most receipts. Anonymous receipts are excluded.
    """
    return summarize_customer_spend(read_table(spark, folder, "receipts"))


CUSTOMER_SPEND_SUMMARY_SQL = f"""{WITH_RECEIPTS}
    SELECT customer_id, count(*) AS receipt_count, count(DISTINCT store_id) AS store_count,
        sum(amount) AS total_spend, min(received_at) AS first_seen, max(received_at) AS last_seen,
        first(store_id ORDER BY at_store DESC, store_id) AS home_store_id
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, store_id) AS at_store FROM countable)
    WHERE customer_id IS NOT NULL GROUP BY ALL"""


def approx_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write a customer sketch per store and date, then estimate monthly distinct customers.

    Daily distinct counts are not additive, but sketches can be merged, so longer periods
    do not require rescanning the receipts.
    """
    daily_sketches = sketches.build_daily_customer_sketches(
        read_table(spark, folder, "receipts")
    )
    return sketches.estimate_monthly_customers(
        materialize(daily_sketches, "customer-sketches")
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments by purchase frequency, basket size and basket value.

    Segments are learned from the data and intended for targeted campaigns. Segment IDs are
    unordered labels.
    """
    return segment_customers(
        build_customer_features(read_table(spark, folder, "receipts"))
    )


def item_recommendations(
    spark: SparkSession, folder: str, holdout_period: timedelta = timedelta(hours=336)
) -> DataFrame:
    """Recommend ten new items per customer, reserving the final ``holdout_period`` for evaluation."""
    receipts = read_table(spark, folder, "receipts")
    cutoff = time_span(receipts).before_end(holdout_period)
    return recommend_items(receipts.filter(F.col("received_at") < cutoff))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first receipt.

    Any receipt at any store counts as activity, including empty receipts and refunds.
    """
    return build_retention_cohorts(read_table(spark, folder, "receipts"))


CUSTOMER_RETENTION_SQL = f"""{WITH_RECEIPTS},
    weeks AS (
        SELECT customer_id, amount, CAST(date_trunc('week', sale_date) AS DATE) AS week
        FROM countable WHERE customer_id IS NOT NULL
    ),
    members AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
    cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) / cohort_size AS retention, sum(amount) AS total_sales_price
    FROM weeks JOIN members USING (customer_id) JOIN cohorts USING (cohort_week)
    GROUP BY cohort_week, week, cohort_size"""
