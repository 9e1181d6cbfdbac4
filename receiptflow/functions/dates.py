"""Date and interval functions for timestamps, independent of the session time zone."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def interval_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned interval of ``duration`` containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / int(duration.total_seconds()))


def interval_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned interval of ``duration`` containing ``timestamp``."""
    return F.timestamp_seconds(
        interval_index(timestamp, duration) * int(duration.total_seconds())
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the calendar date of ``timestamp`` in the given time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def start_of_day(day: date, zone: str = "UTC") -> datetime:
    """Return the start of ``day`` in the given time zone."""
    return datetime.combine(day, time(), ZoneInfo(zone))


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration. Adding a Spark interval would be affected by DST."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + delta // timedelta(microseconds=1)
    )
