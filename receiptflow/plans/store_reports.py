"""Reports over the stored daily totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from receiptflow.functions.dates import DAY
from receiptflow.operators import store_reports, totals
from receiptflow.sources.tables import read_table


def _read_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_day_totals")


def sales_for_date(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Return store totals for ``day``, by default the last complete day (latest date minus one)."""
    daily_totals_df = _read_stored_totals(spark, folder)
    if day is None and (latest_date := totals.get_latest_date(daily_totals_df)):
        day = latest_date - DAY
    return totals.get_sales_for_date(daily_totals_df, day)


SALES_FOR_DATE_SQL = """
    SELECT store_id, total_sales_price FROM store_day_totals
    WHERE sale_date = (SELECT max(sale_date) - 1 FROM store_day_totals)"""


def daily_sales_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build a map from store id to sales total for each date.

    A reader can then fetch a whole date as a single value, for example to populate a cache.
    """
    return totals.build_sales_maps(_read_stored_totals(spark, folder))


def store_totals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the daily totals to store-month, store, month and chain level.

    ``grain`` identifies the aggregation level. Each level sums to the same grand total.
    """
    return store_reports.rollup_totals(_read_stored_totals(spark, folder))


STORE_TOTALS_ROLLUP_SQL = """
    SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, month_start) + 1] AS grain,
        store_id, month_start, count(*) AS row_count, sum(total_sales_price) AS total_sales_price
    FROM (
        SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month_start FROM store_day_totals
    )
    WHERE total_sales_price IS NOT NULL
    GROUP BY CUBE (store_id, month_start) HAVING count(*) > 0"""


def top_stores_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten stores by sales for each date, with their share of that date's sales.

    Only positive totals are ranked and counted; ties are broken by lowest store id.
    """
    return store_reports.get_top_stores(_read_stored_totals(spark, folder))


TOP_STORES_DAILY_SQL = """
    SELECT sale_date,
        CAST(row_number() OVER (PARTITION BY sale_date ORDER BY total_sales_price DESC, store_id)
            AS INT) AS sales_rank,
        store_id, total_sales_price,
        total_sales_price / sum(total_sales_price) OVER (PARTITION BY sale_date) AS sales_share
    FROM store_day_totals WHERE total_sales_price > 0 QUALIFY sales_rank <= 10"""


def store_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily total with the store's rolling 7-day, month-to-date and week-ago sales.

    Windows are calendar-based, so a missing day adds 0 to the sums and does not shift the window.
    """
    return store_reports.compute_sales_trend(_read_stored_totals(spark, folder))


STORE_SALES_TREND_SQL = """
    SELECT day.store_id, day.sale_date, day.total_sales_price,
        coalesce(sum(past.total_sales_price) FILTER (past.sale_date > day.sale_date - 7), 0)
            AS sales_7_days,
        coalesce(sum(past.total_sales_price)
            FILTER (past.sale_date >= date_trunc('month', day.sale_date)), 0) AS month_to_date,
        max(past.total_sales_price) FILTER (past.sale_date = day.sale_date - 7) AS week_ago_total
    FROM store_day_totals day JOIN store_day_totals past
        ON past.store_id = day.store_id
        AND past.sale_date BETWEEN day.sale_date - 31 AND day.sale_date
    GROUP BY ALL"""


def store_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find totals far from the store's weekday baseline, e.g. from double counting or lost batches.

    Uses the median and median absolute deviation (MAD), which are robust to the anomalous days.
    """
    return store_reports.detect_anomalies(_read_stored_totals(spark, folder))


STORE_DAY_ANOMALIES_SQL = """
    WITH days AS (
        SELECT *, dayofweek(sale_date) AS weekday
        FROM store_day_totals WHERE total_sales_price IS NOT NULL
    ),
    levels AS (
        SELECT store_id, weekday, median(total_sales_price) AS usual_total
        FROM days GROUP BY ALL HAVING count(*) >= 8
    ),
    spreads AS (
        SELECT store_id, weekday, usual_total,
            median(abs(total_sales_price - usual_total)) AS spread
        FROM days JOIN levels USING (store_id, weekday) GROUP BY ALL
    )
    SELECT store_id, sale_date, total_sales_price, usual_total, spread,
        CASE WHEN total_sales_price > usual_total THEN 'high' ELSE 'low' END AS direction
    FROM days JOIN spreads USING (store_id, weekday)
    WHERE spread > 0 AND abs(total_sales_price - usual_total) > 6 * spread"""


def store_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each store's next week from its trend and weekly seasonality over all complete days.

    The table's latest date is treated as incomplete. A store needs at least two totals per weekday.
    """
    daily_totals_df = _read_stored_totals(spark, folder)
    return store_reports.forecast_sales(
        daily_totals_df, today=totals.get_latest_date(daily_totals_df)
    )


def same_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the sales change versus four weeks earlier by comparable, new and closed stores.

    The chain's total change is ``comparable_sales - base_sales + gained_sales - lost_sales``.
    """
    return store_reports.same_store_growth(_read_stored_totals(spark, folder))


SAME_STORE_GROWTH_SQL = """
    WITH used AS (
        FROM store_day_totals WHERE total_sales_price IS NOT NULL
            AND sale_date < (SELECT max(sale_date) FROM store_day_totals)
    ),
    paired AS (
        FROM (SELECT store_id, sale_date, total_sales_price AS sales FROM used)
        FULL JOIN (
            SELECT store_id, sale_date + 28 AS sale_date, total_sales_price AS base FROM used
        )
        USING (store_id, sale_date)
    )
    SELECT sale_date, count(sales + base) AS comparable_count,
        coalesce(sum(sales) FILTER (base IS NOT NULL), 0) AS comparable_sales,
        coalesce(sum(base) FILTER (sales IS NOT NULL), 0) AS base_sales,
        CASE WHEN base_sales > 0.005 THEN comparable_sales / base_sales END AS sales_ratio,
        coalesce(sum(sales) FILTER (base IS NULL), 0) AS gained_sales,
        coalesce(sum(base) FILTER (sales IS NULL), 0) AS lost_sales
    FROM paired GROUP BY sale_date HAVING count(sales) > 0 AND count(base) > 0"""
