"""Keep Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reuses it."""
    return F.transform(F.array(value), func)[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, for use in ``withColumn`` or ``select``.

    Spark pushes a filter on a computed column below the projection, duplicating the expression.
    It cannot push that filter below a generator, so this uses one that yields exactly one row.
    """
    return F.inline(F.array(F.struct(value)))
