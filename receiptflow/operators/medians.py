"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.operators.skew import (
    assign_range_buckets,
    join_lookup,
    with_preceding_aggregate,
)


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``size`` and ``median``, averaging the middle two values for even sizes.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. Here
    the values are counted and then ranked by range bucket, so a large group spans many tasks.
    """
    value_counts = df.filter(F.isnotnull(column)).groupBy(*keys, column).count()
    bucketed = assign_range_buckets(value_counts, [*keys, column])
    ranked = with_preceding_aggregate(
        bucketed, "lower", F.sum, F.col("count"), keys=keys, order=[column]
    )
    group_sizes = bucketed.groupBy(*keys).agg(F.sum("count").alias("size"))
    preceding_count = F.coalesce("lower", F.lit(0))
    size = F.col("size")
    return (
        join_lookup(ranked, group_sizes, keys)
        .filter(
            (2 * preceding_count <= size)
            & (size <= 2 * (preceding_count + F.col("count")))
        )
        .groupBy(*keys, "size")
        .agg((F.min(column) / 2 + F.max(column) / 2).alias("median"))
    )
