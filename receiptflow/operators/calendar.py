"""Compute the distinct dates and time range covered by a table."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.dates import shift_timestamp


class TimeSpan(NamedTuple):
    """Start and end timestamps as literals, to allow predicate pushdown. Null if unknown."""

    first: Column
    last: Column

    def before_end(self, duration: timedelta) -> Column:
        return shift_timestamp(self.last, -duration)

    def widened(self, before: timedelta, after: timedelta) -> "TimeSpan":
        return TimeSpan(
            shift_timestamp(self.first, -before), shift_timestamp(self.last, after)
        )


def time_span(
    df: DataFrame, start_col: str = "received_at", end_col: str | None = None
) -> TimeSpan:
    """Return the span from min ``start_col`` to max ``end_col``, which defaults to ``start_col``."""
    bounds = df.agg(
        F.unix_micros(F.min(start_col)), F.unix_micros(F.max(end_col or start_col))
    ).first()
    return TimeSpan(
        *(F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds)
    )


def distinct_dates_array(df: DataFrame, date_col: Column) -> Column:
    """Return a scalar subquery of the sorted distinct dates, bounded at one element per day."""
    dates = df.select(date_col.alias("day")).distinct()
    return dates.agg(F.sort_array(F.collect_list("day"))).scalar()


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[date]:
    """Eagerly collect the distinct dates to the driver so they can be used for file pruning."""
    return set(df.agg(F.collect_set(date_col)).first()[0])
