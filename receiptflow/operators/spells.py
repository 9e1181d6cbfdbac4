"""Sessionize receipts using an inactivity gap.

Sessions are mergeable, so they can be built incrementally from batches in any order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.functions.dates import interval_index, shift_timestamp


def preaggregate_sessions(
    sales: DataFrame, keys: Sequence[str], gap: timedelta, *sum_exprs: Column
) -> DataFrame:
    """Aggregate receipts into partial sessions using tumbling windows of length ``gap``.

    A key's receipts within one window always belong to the same session. This aggregates before
    the shuffle and reduces even a hot key to one row per window.
    """
    return (
        sales.groupBy(*keys, interval_index("received_at", gap).alias("interval"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            *sum_exprs
        )
        .drop("interval")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap`` apart, summing their metrics."""
    sum_columns = [
        name for name in sessions.columns if name not in (*keys, "first_at", "last_at")
    ]
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("first_at") <= shift_timestamp("reached", gap)
    session_start = F.max(
        F.when(continues_session, None).otherwise(F.col("first_at"))
    ).over(window)
    return (
        sessions.withColumn("reached", max_previous_end)
        .withColumn("first_at", session_start)
        .groupBy(*keys, "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in sum_columns)
        )
    )


def pauses(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's merged sessions, from ``last_seen`` to ``resumed_at``."""
    resumed_at = F.lead("first_at").over(Window.partitionBy(*keys).orderBy("first_at"))
    gap_bounds = F.col("last_at").alias("last_seen"), resumed_at.alias("resumed_at")
    gaps = sessions.select(*keys, *gap_bounds)
    return gaps.dropna(subset="resumed_at")


def split_sessions_by_gaps(
    time_ranges: DataFrame, gaps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each key's single time range into sessions by removing the ``gaps`` within it."""
    range_starts = time_ranges.select(*keys, F.col("first_at").alias("resumed_at"))
    range_ends = time_ranges.select(*keys, F.col("last_at").alias("last_seen"))
    boundaries = gaps.unionByName(range_starts, allowMissingColumns=True)
    boundaries = boundaries.unionByName(range_ends, allowMissingColumns=True)
    last_at = F.lead("last_seen").over(Window.partitionBy(*keys).orderBy("last_seen"))
    sessions = boundaries.select(
        *keys, F.col("resumed_at").alias("first_at"), last_at.alias("last_at")
    )
    return sessions.dropna(subset="first_at")
