"""Validation and reports over the receipt archive. Rows and ids are not deduplicated.

A receipt is countable if it has a store and a finite price on every item. Reports use only those.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.operators import receipt_reports, sketches
from receiptflow.operators.receipts import (
    explode_line_items,
    with_amounts,
    with_validation_result,
)
from receiptflow.plans.common_sql import WITH_RECEIPTS, utc_date_sql
from receiptflow.sources.tables import read_table
from receiptflow.workspace import new_scratch_path


def validate_receipts(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Validate every receipt against the full data model and return the result for each.

    A single pass writes two partitions under ``destination``: ``accepted=true``, and the quarantine
    partition ``accepted=false``, which includes all rejection reasons.
    """
    destination = destination or new_scratch_path(spark, "checked-receipts")
    validated_df = with_validation_result(read_table(spark, folder, "receipts"))
    validated_df.write.partitionBy("accepted").parquet(destination)
    output_df = spark.read.schema(validated_df.schema).parquet(destination)
    return output_df.select(
        "receipt_id", "store_id", "customer_id", "received_at", "accepted", "reasons"
    )


VALIDATE_RECEIPTS_SQL = """
    SELECT receipt_id, store_id, customer_id, received_at, len(reasons) = 0 AS accepted, reasons
    FROM (
        SELECT *, [item FOR item IN items IF item IS NOT NULL] AS present, list_filter([
            CASE WHEN store_id IS NULL THEN 'missing_store_id' END,
            CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
            CASE WHEN receipt_id IS NULL THEN 'missing_receipt_id' END,
            CASE WHEN items IS NULL THEN 'missing_items' END,
            CASE WHEN len(present) < len(items) THEN 'bad_items' END,
            CASE WHEN list_bool_or([i.item_id IS NULL FOR i IN present]) THEN 'missing_item_id' END,
            CASE WHEN list_bool_or([i.quantity IS NULL FOR i IN present])
                THEN 'missing_quantity' END,
            CASE WHEN list_bool_or([i.total_price_paid IS NULL FOR i IN present])
                THEN 'missing_total_price_paid' END,
            CASE WHEN list_bool_or([NOT isfinite(i.total_price_paid) FOR i IN present])
                THEN 'non_finite_price' END
        ], lambda reason: reason IS NOT NULL) AS reasons
        FROM receipts
    )"""


def explode_receipt_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode countable receipts into one row per item, with the store and the price paid.

    Item reports use this flattened form. The price is the original line total.
    """
    receipts_df = read_table(spark, folder, "receipts")
    return explode_line_items(
        receipts_df.select("store_id", "receipt_id", "received_at", "items")
    )


EXPLODE_RECEIPT_ITEMS_SQL = f"""{WITH_RECEIPTS}
    SELECT store_id, receipt_id, received_at, item_no, item_id, quantity, total_price_paid
    FROM lines"""


def receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each receipt's item count and total, using null instead of a partial sum.

    No receipts are filtered out, so a null total indicates missing or invalid prices.
    """
    receipts_df = with_amounts(read_table(spark, folder, "receipts"))
    receipt_total = F.col("amount").alias("receipt_total")
    return receipts_df.select(
        "receipt_id", "store_id", "received_at", "item_count", receipt_total
    )


RECEIPT_TOTALS_SQL = f"""{WITH_RECEIPTS}
    SELECT receipt_id, store_id, received_at, CAST(len(items) AS INT) AS item_count,
        amount AS receipt_total
    FROM priced"""


def processing_date_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each store's sales whose processing date differs from their event date.

    Daily totals use the arrival date, so this explains discrepancies with a store's own records.
    """
    return receipt_reports.summarize_date_drift(read_table(spark, folder, "receipts"))


PROCESSING_DATE_DRIFT_SQL = f"""{WITH_RECEIPTS}
    SELECT store_id, created_date, sale_date, CAST(sale_date - created_date AS INT) AS days_late,
        count(*) AS receipt_count, sum(amount) AS total_sales_price
    FROM (SELECT *, {utc_date_sql("created_at")} AS created_date FROM countable)
    WHERE created_date <> sale_date GROUP BY ALL"""


def store_refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Split each store's daily total into gross sales and refunds.

    A refund is a line item with a negative price. The net total alone can mask high refund volume.
    """
    return receipt_reports.summarize_refunds(read_table(spark, folder, "receipts"))


STORE_REFUND_SUMMARY_SQL = f"""{WITH_RECEIPTS}
    SELECT store_id, sale_date, count(*) AS receipt_count,
        coalesce(sum(list_sum(sold)), 0) AS gross_sales,
        CAST(sum(len(refunded)) AS BIGINT) AS refund_count,
        coalesce(sum(list_sum(refunded)), 0) AS refund_total, sum(amount) AS total_sales_price
    FROM (
        SELECT *, [i.total_price_paid FOR i IN items IF i.total_price_paid > 0] AS sold,
            [-i.total_price_paid FOR i IN items IF i.total_price_paid < 0] AS refunded
        FROM countable
    ) GROUP BY ALL"""


def top_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top five items by sales.

    Sales are net of refunds and rounded to cents for ranking; ties are broken by lowest item id.
    """
    return receipt_reports.get_top_items(read_table(spark, folder, "receipts"))


TOP_ITEMS_PER_STORE_SQL = f"""{WITH_RECEIPTS}
    SELECT store_id,
        CAST(row_number() OVER (PARTITION BY store_id ORDER BY round(item_sales, 2) DESC, item_id)
            AS INT) AS sales_rank,
        item_id, units, item_sales
    FROM (
        SELECT store_id, item_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
            sum(total_price_paid) AS item_sales
        FROM lines WHERE item_id IS NOT NULL GROUP BY ALL
    ) QUALIFY sales_rank <= 5"""


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find line items with outlier unit prices, such as those with a misplaced decimal point.

    An outlier is over three times the item's median or under a third of it. Only items with at
    least five lines are checked.
    """
    return receipt_reports.find_price_outliers(read_table(spark, folder, "receipts"))


UNIT_PRICE_OUTLIERS_SQL = f"""{WITH_RECEIPTS},
    sold AS (
        SELECT store_id, receipt_id, received_at, item_no, item_id,
            total_price_paid / quantity AS unit_price
        FROM lines WHERE quantity > 0 AND total_price_paid > 0
    ),
    usual AS (
        SELECT item_id, median(unit_price) AS usual_price
        FROM sold GROUP BY ALL HAVING count(*) >= 5
    )
    FROM sold JOIN usual USING (item_id)
    WHERE unit_price > 3 * usual_price OR unit_price < usual_price / 3"""


def approx_receipt_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of receipt value for each store.

    Approximate quantiles distinguish typical receipts from large ones without a per-store sort.
    """
    return sketches.estimate_receipt_quantiles(read_table(spark, folder, "receipts"))
