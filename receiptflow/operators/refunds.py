"""Match refunds to the latest earlier purchase of the same item, customer and store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.dates import interval_index, shift_timestamp
from receiptflow.operators.skew import (
    RANGE_BUCKET_COLUMN,
    bloom_prefilter,
    with_preceding_aggregate,
)

PURCHASE_KEY = ["store_id", "customer_id", "item_id"]

_TIME_BUCKET_DURATION = timedelta(hours=1)


def match_refunds(
    line_items: DataFrame,
    max_age: timedelta,
    cache_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``purchased_at`` for each distinct key and ``refunded_at`` with a matching purchase.

    ``line_items`` holds refunds and purchases with their key, timestamp ``at`` and ``is_purchase``.
    This as-of join orders both on one timeline per key and forward-fills the last purchase time,
    avoiding a pairwise join. ``cache_fn`` caches the timeline, which is read twice.
    """
    line_items = line_items.select(*PURCHASE_KEY, "at", "is_purchase").dropna(
        subset=PURCHASE_KEY
    )
    candidates = bloom_prefilter(
        line_items, line_items.filter("NOT is_purchase"), PURCHASE_KEY
    )
    timeline = cache_fn(candidates.distinct()).withColumn(
        RANGE_BUCKET_COLUMN, interval_index("at", _TIME_BUCKET_DURATION)
    )
    # Refunds sort first on timestamp ties, so they only match strictly earlier purchases.
    forward_filled = with_preceding_aggregate(
        timeline,
        "purchased_at",
        F.max,
        F.when(F.col("is_purchase"), F.col("at")),
        keys=PURCHASE_KEY,
        order=["at", "is_purchase"],
    )
    within_max_age = F.col("at") <= shift_timestamp("purchased_at", max_age)
    return forward_filled.filter(~F.col("is_purchase") & within_max_age).select(
        *PURCHASE_KEY, F.col("at").alias("refunded_at"), "purchased_at"
    )
