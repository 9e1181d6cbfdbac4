"""Reports and a forecast over stored daily totals, which have one row per store and date.

The daily grain bounds each store's row count, so per-store windows and exact medians are cheap.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.functions.numbers import sum_or_zero
from receiptflow.operators.skew import join_lookup
from receiptflow.schemas import STORE_DAY_KEY

_TOTAL_COLUMN = "total_sales_price"
_DAYS_PER_WEEK = 7


def rollup_totals(stored_totals: DataFrame) -> DataFrame:
    """Sum non-null totals by store and month, by store, by month and overall."""
    has_store = F.isnotnull("store_id")
    has_month = F.isnotnull("month_start")
    grain = (
        F.when(has_store & has_month, "store_month")
        .when(has_store, "store")
        .when(has_month, "month")
        .otherwise("all")
    )
    return (
        stored_totals.filter(F.isnotnull(_TOTAL_COLUMN))
        .groupBy("store_id", F.trunc("sale_date", "month").alias("month_start"))
        .agg(F.count("*").alias("row_count"), F.sum(_TOTAL_COLUMN).alias(_TOTAL_COLUMN))
        .cube("store_id", "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(_TOTAL_COLUMN).alias(_TOTAL_COLUMN),
        )
        .select(
            grain.alias("grain"), "store_id", "month_start", "row_count", _TOTAL_COLUMN
        )
    )


def get_top_stores(stored_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top stores by sales per date, with their share of that date's positive totals.

    Spark applies the top-N limit within each task before shuffling by date.
    """
    positive_totals = stored_totals.filter(F.col(_TOTAL_COLUMN) > 0)
    rank_window = Window.partitionBy("sale_date").orderBy(
        F.desc(_TOTAL_COLUMN), "store_id"
    )
    ranked = positive_totals.withColumn("sales_rank", F.row_number().over(rank_window))
    chain_totals = positive_totals.groupBy("sale_date").agg(
        F.sum(_TOTAL_COLUMN).alias("chain_total")
    )
    share = (F.col(_TOTAL_COLUMN) / F.col("chain_total")).alias("sales_share")
    top_stores = join_lookup(
        ranked.filter(F.col("sales_rank") <= top_n), chain_totals, ["sale_date"]
    )
    return top_stores.select(
        "sale_date", "sales_rank", "store_id", _TOTAL_COLUMN, share
    )


def compute_sales_trend(stored_totals: DataFrame) -> DataFrame:
    """Return each daily total with the store's rolling 7-day, month-to-date and week-ago sales."""
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date"))
    month_window = Window.partitionBy(
        "store_id", F.trunc("sale_date", "month")
    ).orderBy("sale_date")
    sales_sum = F.sum(F.coalesce(_TOTAL_COLUMN, F.lit(0.0)))
    return stored_totals.select(
        *STORE_DAY_KEY,
        _TOTAL_COLUMN,
        sales_sum.over(store_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)).alias(
            "sales_7_days"
        ),
        sales_sum.over(month_window).alias("month_to_date"),
        F.max(_TOTAL_COLUMN)
        .over(store_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK))
        .alias("week_ago_total"),
    )


def detect_anomalies(
    stored_totals: DataFrame, mad_threshold: float = 6, min_days: int = 8
) -> DataFrame:
    """Find totals over ``mad_threshold`` median absolute deviations from the store's weekday median."""
    weekday_window = Window.partitionBy("store_id", "weekday")
    deviation = F.col(_TOTAL_COLUMN) - F.col("usual_total")
    mad = F.col("spread")
    return (
        stored_totals.filter(F.isnotnull(_TOTAL_COLUMN))
        .withColumn("weekday", F.weekday("sale_date"))
        .withColumn("days", F.count("*").over(weekday_window))
        .withColumn("usual_total", F.median(_TOTAL_COLUMN).over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .filter(
            (F.col("days") >= min_days)
            & (mad > 0)
            & (F.abs(deviation) > mad_threshold * mad)
        )
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .select(*STORE_DAY_KEY, _TOTAL_COLUMN, "usual_total", "spread", "direction")
    )


def forecast_sales(
    stored_totals: DataFrame, today: date | None, horizon_days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Forecast each store's sales for ``horizon_days`` after ``today``, using totals before it.

    The model is a least-squares fit with one intercept per weekday and a shared slope. It has a
    closed form: the slope pools the within-weekday covariances, and each weekday's line passes
    through that weekday's means. A store needs at least two totals for every weekday.
    """
    origin = F.lit(today).cast("date")
    day_offset = F.datediff("sale_date", origin)
    store_window = Window.partitionBy("store_id")
    weekday_fits = (
        stored_totals.filter(F.isnotnull(_TOTAL_COLUMN) & (F.col("sale_date") < origin))
        .groupBy("store_id", F.weekday("sale_date").alias("weekday"))
        .agg(
            F.count("*").alias("n"),
            F.avg(day_offset).alias("mean_day"),
            F.avg(_TOTAL_COLUMN).alias("mean_total"),
            F.regr_sxy(_TOTAL_COLUMN, day_offset).alias("co_moment"),
            F.regr_sxx(_TOTAL_COLUMN, day_offset).alias("day_moment"),
        )
        .filter(F.col("n") >= 2)
        .withColumns(
            {
                "weekdays": F.count("*").over(store_window),
                "training_days": F.sum("n").over(store_window),
                "slope": F.sum("co_moment").over(store_window)
                / F.sum("day_moment").over(store_window),
            }
        )
        .filter(F.col("weekdays") == _DAYS_PER_WEEK)
    )
    days_from_mean = F.datediff("forecast_date", origin) - F.col("mean_day")
    return (
        weekday_fits.withColumn(
            "forecast_date",
            F.explode(
                F.sequence(F.date_add(origin, 1), F.date_add(origin, horizon_days))
            ),
        )
        .filter(F.weekday("forecast_date") == F.col("weekday"))
        .withColumn(
            "forecast_sales", F.col("mean_total") + F.col("slope") * days_from_mean
        )
        .select("store_id", "forecast_date", "forecast_sales", "training_days")
    )


def same_store_growth(
    stored_totals: DataFrame, lag_days: int = 4 * _DAYS_PER_WEEK
) -> DataFrame:
    """Compare each date's same-store sales with the baseline ``lag_days`` earlier.

    Stores with a total on only one of the two dates count toward gained or lost sales. Each total
    is exploded to its own date and the date it is a baseline for, avoiding a self-join and its
    second scan. Null totals and the latest date, which is incomplete, are excluded.
    """
    sale_date = F.col("sale_date")
    current = F.col("now")
    baseline = F.col("then")
    complete_totals = stored_totals.dropna(subset=_TOTAL_COLUMN).filter(
        sale_date < stored_totals.agg(F.max(sale_date)).scalar()
    )
    exploded = complete_totals.withColumn("shift", F.explode(F.lit([0, lag_days])))
    paired = exploded.groupBy(
        "store_id", F.date_add(sale_date, "shift").alias("sale_date")
    ).agg(
        F.max(F.when(F.col("shift") == 0, F.col(_TOTAL_COLUMN))).alias("now"),
        F.max(F.when(F.col("shift") > 0, F.col(_TOTAL_COLUMN))).alias("then"),
    )
    is_comparable = current.isNotNull() & baseline.isNotNull()
    base_sales = F.col("base_sales")
    daily_summary = paired.groupBy("sale_date").agg(
        F.least(F.count(current), F.count(baseline)).alias("fewest_stores"),
        F.count_if(is_comparable).alias("comparable_count"),
        sum_or_zero(F.when(is_comparable, current)).alias("comparable_sales"),
        sum_or_zero(F.when(is_comparable, baseline)).alias("base_sales"),
        sum_or_zero(F.when(~is_comparable, current)).alias("gained_sales"),
        sum_or_zero(F.when(~is_comparable, baseline)).alias("lost_sales"),
    )
    ratio = F.when(base_sales > 0.005, F.col("comparable_sales") / base_sales).alias(
        "sales_ratio"
    )
    return daily_summary.filter("fewest_stores > 0").select(
        sale_date,
        "comparable_count",
        "comparable_sales",
        base_sales,
        ratio,
        "gained_sales",
        "lost_sales",
    )
