"""Parse user-entered strings as numbers. Invalid values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too permissive: they accept control characters, "1d", hex floats and "inf".
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing a sign and surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing a sign, fraction, exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
