"""Store totals: all-time, per batch and per date.

``sales`` is any DataFrame with one row per receipt and the columns ``store_id``, ``has_items`` and
``amount``, such as decoded messages or countable receipts. Running totals include a store only
once it has sold an item, whereas a receipt without items still creates a daily total of 0.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.functions.dates import DAY, interval_index, interval_start, utc_date
from receiptflow.functions.numbers import is_finite
from receiptflow.operators.calendar import distinct_dates_array
from receiptflow.operators.skew import RANGE_BUCKET_COLUMN, with_preceding_aggregate
from receiptflow.schemas import STORE_DAY_KEY

BATCH_INTERVAL = timedelta(seconds=30)


def total() -> Column:
    return F.sum("amount").alias("total_sales_price")


def compute_store_totals(sales: DataFrame) -> DataFrame:
    """Compute total sales for each store that has sold at least one item."""
    return sales.filter("has_items").groupBy("store_id").agg(total())


def compute_counts_and_totals(sales: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute the receipt count and total sales for each group."""
    return sales.groupBy(*group_by).agg(F.count("*").alias("receipt_count"), total())


def daily_totals(sales: DataFrame, sale_date: Column | None = None) -> DataFrame:
    """Sum valid receipts per store and date, defaulting to the UTC date of ``received_at``."""
    sale_date = utc_date("received_at") if sale_date is None else sale_date
    return sales.groupBy("store_id", sale_date.alias("sale_date")).agg(total())


def compute_batch_totals(
    sales: DataFrame, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Compute the item count and sales per store and batch interval."""
    return (
        sales.filter("has_items")
        .groupBy(
            interval_start("received_at", interval).alias("batch_start"), "store_id"
        )
        .agg(
            F.sum("item_count").alias("item_count"),
            F.sum("amount").alias("batch_sales"),
        )
    )


def compute_running_total_updates(
    sales: DataFrame, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Build a change feed of each store's running total before and after every batch with sales.

    Batches are bucketed by day to spread a high-volume store across tasks.
    """
    batch_sales = F.col("batch_sales")
    previous_total = F.col("previous_total")
    batches = with_preceding_aggregate(
        compute_batch_totals(sales, interval).withColumn(
            RANGE_BUCKET_COLUMN, interval_index("batch_start", DAY)
        ),
        "previous_total",
        F.sum,
        batch_sales,
        keys=["store_id"],
        order=["batch_start"],
    )
    running_total = F.coalesce(previous_total + batch_sales, batch_sales).alias(
        "total_sales_price"
    )
    return batches.select("batch_start", "store_id", previous_total, running_total)


def build_daily_snapshots(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return every known store's running total for each date present in ``arrivals``.

    Each total is forward-filled until the store's next sale, which generates only the required
    rows and avoids a cross join of stores and dates.
    """
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    sale_date = F.col("sale_date")
    next_sale = F.col("next_sale")
    running_totals = daily_totals(sales.filter("has_items")).withColumns(
        {
            "total_sales_price": F.sum("total_sales_price").over(store_window),
            "next_sale": F.lead("sale_date").over(store_window),
        }
    )
    fill_dates = F.filter(
        "batch_dates",
        lambda day: (day >= sale_date) & (next_sale.isNull() | (day < next_sale)),
    )
    return (
        running_totals.withColumn(
            "batch_dates", distinct_dates_array(arrivals, utc_date("received_at"))
        )
        .withColumn("batch_date", F.explode(fill_dates))
        .withColumn("had_items", F.col("batch_date") == sale_date)
        .select("batch_date", "store_id", "total_sales_price", "had_items")
    )


def filter_finite_amounts(deltas: DataFrame) -> DataFrame:
    return deltas.filter(is_finite(F.col("amount")))


def get_sales_for_date(stored_totals: DataFrame, sale_date: date | None) -> DataFrame:
    """Return the stored totals for ``sale_date``."""
    return stored_totals.filter(F.col("sale_date") == F.lit(sale_date)).select(
        "store_id", "total_sales_price"
    )


def get_latest_date(stored_totals: DataFrame) -> date | None:
    return stored_totals.agg(F.max("sale_date")).first()[0]


def find_total_mismatches(
    stored_totals: DataFrame, recomputed_totals: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Find stored totals that are missing, extra or different on the dates in ``recomputed_totals``."""

    def prepare_join_side(totals: DataFrame, label: str) -> DataFrame:
        amount = F.col("total_sales_price").alias(f"{label}_total")
        return totals.select(*STORE_DAY_KEY, amount, F.lit(True).alias(label))

    sale_date = F.col("sale_date")
    totals_to_check = stored_totals.filter(
        F.array_contains(distinct_dates_array(recomputed_totals, sale_date), sale_date)
    )
    difference = F.abs(F.col("stored_total") - F.col("recounted_total"))
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("recounted"), "extra")
        .when(difference.isNull() | (difference > tolerance), "differs")
    )
    return (
        prepare_join_side(totals_to_check, "stored")
        .join(prepare_join_side(recomputed_totals, "recounted"), STORE_DAY_KEY, "full")
        .select(
            *STORE_DAY_KEY, "stored_total", "recounted_total", status.alias("status")
        )
        .filter(F.isnotnull("status"))
    )


def build_sales_maps(stored_totals: DataFrame) -> DataFrame:
    """Build a store-to-total map for each date. All stores for a date end up in a single row."""
    entries = F.sort_array(F.collect_list(F.struct("store_id", "total_sales_price")))
    return stored_totals.groupBy("sale_date").agg(
        F.count("*").alias("store_count"),
        F.map_from_entries(entries).alias("sales_by_store"),
    )


def with_snapshot_entry(totals: DataFrame) -> DataFrame:
    """Add ``entry``, the store's total serialized as an indented JSON object for the snapshot array."""
    field_names = [
        name
        for name in ("topic", "store_id", "total_sales_price")
        if name in totals.columns
    ]
    lines = [
        F.concat(
            F.lit(f'    "{name}": '), F.btrim(F.to_json(F.array(name)), F.lit("[]"))
        )
        for name in field_names
    ]
    entry = F.concat(F.lit("  {\n"), F.concat_ws(",\n", *lines), F.lit("\n  }"))
    return totals.withColumn("entry", entry)


def render_snapshot_document(totals: DataFrame) -> DataFrame:
    """Render all stores as a JSON array in a single row, or return no rows if ``totals`` is empty.

    Entries are rendered in parallel; only the final concatenation runs in a single task.
    """
    entries = F.sort_array(F.collect_list(F.struct("store_id", "entry")))["entry"]
    return (
        with_snapshot_entry(totals)
        .agg(
            F.concat(F.lit("[\n"), F.array_join(entries, ",\n"), F.lit("\n]")).alias(
                "snapshot"
            ),
            F.count("*").alias("store_count"),
            F.sum("total_sales_price").alias("grand_total"),
        )
        .filter(F.col("store_count") > 0)
    )


def render_snapshot_lines(totals: DataFrame) -> DataFrame:
    """Render the snapshot array as one ``line`` per store, sorted and distributed across tasks."""
    sort_columns = [name for name in ("store_id", "topic") if name in totals.columns]
    sort_key = F.struct(*sort_columns)
    bounds = F.col("bounds")
    bounds_subquery = totals.agg(
        F.struct(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    ).scalar()
    prefix = F.when(sort_key == bounds["first"], "[\n").otherwise("")
    suffix = F.when(sort_key == bounds["last"], "\n]").otherwise(",")
    entries = (
        with_snapshot_entry(totals)
        .withColumn("bounds", bounds_subquery)
        .orderBy(*sort_columns)
    )
    return entries.select(F.concat(prefix, "entry", suffix).alias("line"))
