"""Reports over typed receipts. Receipts that cannot be totalled are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.functions.dates import utc_date
from receiptflow.functions.numbers import sum_or_zero
from receiptflow.operators.medians import exact_medians
from receiptflow.operators.receipts import filter_countable_receipts, explode_line_items
from receiptflow.operators.skew import join_lookup
from receiptflow.operators.totals import compute_counts_and_totals, total
from receiptflow.workspace import materialize


def summarize_date_drift(receipts: DataFrame) -> DataFrame:
    """Summarize each store's sales whose booking date differs from the point-of-sale date."""
    dated_receipts = filter_countable_receipts(receipts).withColumns(
        {"created_date": utc_date("created_at"), "sale_date": utc_date("received_at")}
    )
    days_late = F.datediff("sale_date", "created_date")
    return compute_counts_and_totals(
        dated_receipts.filter(days_late != 0),
        *("store_id", "created_date", "sale_date", days_late.alias("days_late")),
    )


def summarize_refunds(receipts: DataFrame) -> DataFrame:
    """Compute each store's daily total, split into gross sales and refunds."""

    def sum_over_items(value_fn, initial_value: float = 0.0) -> Column:
        receipt_sum = F.aggregate(
            "items.total_price_paid",
            F.lit(initial_value),
            lambda acc, price: acc + value_fn(price),
        )
        return F.sum(receipt_sum)

    return (
        filter_countable_receipts(receipts)
        .groupBy("store_id", utc_date("received_at").alias("sale_date"))
        .agg(
            F.count("*").alias("receipt_count"),
            sum_over_items(lambda price: F.greatest(price, F.lit(0.0))).alias(
                "gross_sales"
            ),
            sum_over_items(lambda price: (price < 0).cast("int"), 0).alias(
                "refund_count"
            ),
            sum_over_items(lambda price: F.greatest(-price, F.lit(0.0))).alias(
                "refund_total"
            ),
            total(),
        )
    )


def get_top_items(receipts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each store's top items by sales rounded to cents, breaking ties by lowest item id."""
    rank_window = Window.partitionBy("store_id").orderBy(
        F.round("item_sales", 2).desc(), "item_id"
    )
    return (
        explode_line_items(receipts)
        .filter(F.isnotnull("item_id"))
        .groupBy("store_id", "item_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            F.sum("total_price_paid").alias("item_sales"),
        )
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select("store_id", "sales_rank", "item_id", "units", "item_sales")
    )


def summarize_customer_spend(receipts: DataFrame) -> DataFrame:
    """Summarize each customer's spend, frequency, recency and most visited store."""
    first_last_seen = (
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    return (
        filter_countable_receipts(receipts)
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", "store_id")
        .agg(F.count("*").alias("receipts"), total(), *first_last_seen)
        .groupBy("customer_id")
        .agg(
            F.sum("receipts").alias("receipt_count"),
            F.count("*").alias("store_count"),
            F.sum("total_sales_price").alias("total_spend"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min_by("store_id", F.struct(-F.col("receipts"), "store_id")).alias(
                "home_store_id"
            ),
        )
    )


def find_price_outliers(
    receipts: DataFrame, factor: float = 3, min_lines: int = 5
) -> DataFrame:
    """Find lines whose unit price is more than ``factor`` times above or below the item median."""
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    lines = (
        explode_line_items(receipts)
        .filter(
            F.isnotnull("item_id")
            & (F.col("quantity") > 0)
            & (F.col("total_price_paid") > 0)
        )
        .withColumn("unit_price", F.try_divide("total_price_paid", "quantity"))
        .select(
            "store_id", "receipt_id", "received_at", "item_no", "item_id", "unit_price"
        )
    )
    item_medians = (
        exact_medians(lines, ["item_id"], "unit_price")
        .filter(F.col("size") >= min_lines)
        .select("item_id", F.col("median").alias("usual_price"))
    )
    return (
        join_lookup(lines, materialize(item_medians, "usual-prices"), ["item_id"])
        .filter((price > median_price * factor) | (price < median_price / factor))
        .select(*lines.columns, median_price)
    )


def build_retention_cohorts(receipts: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for customer cohorts, defined by first active week.

    Weeks begin on Monday, in UTC. Receipts are pre-aggregated by customer and week before the
    shuffle, so the number of weeks bounds the rows of even a hot key such as a house account.
    """
    week = F.trunc(utc_date("received_at"), "week").alias("week")
    sales_column = "total_sales_price"
    customer_receipts = filter_countable_receipts(receipts).dropna(subset="customer_id")
    cohort_activity = (
        customer_receipts.groupBy("customer_id", week)
        .agg(total())
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum(sales_column).alias(sales_column),
        )
    )
    # Every cohort member is active in the first week, so the weekly maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        sales_column,
    )
