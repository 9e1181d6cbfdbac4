"""Joins and running aggregates that keep partitions balanced under key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.functions.offset_bits import (
    BLOCK_SIZE,
    offset_bitmask,
    block_index,
    holds,
)
from receiptflow.workspace import materialize

BROADCAST_ROWS = 500_000
HOT_KEYS = 10_000
NUM_SALT_BUCKETS = 32
RANGE_BUCKET_COLUMN = "slice"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_size: int | None = None,
) -> DataFrame:
    """Join a large, skewed fact table to a narrow lookup table with few rows per key.

    Lookups of up to ``BROADCAST_ROWS`` rows are broadcast. Larger ones are replicated
    ``NUM_SALT_BUCKETS`` times for a salted join. The lookup is counted by default, so it should be
    cheap to read; if its rows hold arrays, pass the number of elements as ``lookup_size`` instead.
    ``how`` must be a join type driven by the left side: inner, left, left_semi or left_anti.
    """
    if (lookup.count() if lookup_size is None else lookup_size) <= BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), list(keys), how)
    # Salting by partition ID also spreads identical rows and is deterministic across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_isolating_hot_keys(
    facts: DataFrame, lookup: DataFrame, key: str, max_lookup_rows: int
) -> DataFrame:
    """Inner join to a lookup that has one row per key and is too large to replicate for salting.

    The lookup's ``facts`` column holds the fact row count per key, and ``max_lookup_rows`` is an
    upper bound on the lookup's size. Above ``BROADCAST_ROWS``, only the ``HOT_KEYS`` most frequent
    keys are broadcast. Only facts with the remaining keys are shuffled, and each of those keys
    accounts for less than ``1 / HOT_KEYS`` of the fact rows.
    """
    if max_lookup_rows <= BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup.drop("facts")), key)
    lookup = materialize(lookup, "lookup")
    hot_rows = lookup.orderBy(F.desc("facts"), key).limit(HOT_KEYS).drop("facts")
    hot_lookup = F.broadcast(materialize(hot_rows, "hot-keys"))
    cold_joined = facts.join(hot_lookup, key, "left_anti").join(
        lookup.drop("facts"), key
    )
    return facts.join(hot_lookup, key).unionByName(cold_joined)


def bloom_prefilter(
    facts: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most facts whose keys are absent from ``build_side``, to reduce a downstream shuffle.

    Uses a single-hash Bloom filter capped at ``BROADCAST_ROWS`` words, so a larger ``build_side``
    only raises the false positive rate. Exact matching is left to the caller.
    """
    bit_index = F.pmod(F.xxhash64(*keys), BROADCAST_ROWS * BLOCK_SIZE)
    bloom_words = build_side.groupBy(block_index(bit_index).alias("_word")).agg(
        F.bit_or(offset_bitmask(bit_index)).alias("_bits")
    )
    is_set = (block_index(bit_index) == F.col("_word")) & holds(
        F.col("_bits"), bit_index
    )
    return facts.join(F.broadcast(bloom_words), is_set, "left_semi")


def assign_range_buckets(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Split rows into evenly sized range buckets, adding a ``slice`` ID that ascends with ``order``.

    Range boundaries are sampled, so the result is materialized to keep them stable across
    downstream reads and task retries.
    """
    bucketed = rows.repartitionByRange(*order).withColumn(
        RANGE_BUCKET_COLUMN, F.spark_partition_id()
    )
    return materialize(bucketed, "slices")


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_fn: Callable[[Column | str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the sum, min or max of ``value`` over all preceding rows with the same keys.

    Equivalent to a window frame from unbounded preceding to the previous row, without sorting an
    entire key in one task. ``rows`` must have a ``slice`` bucket column that is non-decreasing
    along ``order``. Each bucket is windowed separately, starting with a seed row that holds the
    aggregate of all earlier buckets.
    """

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return agg_fn("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    data_rows = rows.withColumns({"_value": value, "_own": F.lit(True)})
    seed_rows = (
        data_rows.groupBy(*keys, RANGE_BUCKET_COLUMN)
        .agg(agg_fn("_value").alias("_value"))
        .withColumns(
            {
                "_value": aggregate_preceding(keys, [RANGE_BUCKET_COLUMN]),
                "_own": F.lit(False),
            }
        )
    )
    return (
        data_rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            name, aggregate_preceding([*keys, RANGE_BUCKET_COLUMN], ["_own", *order])
        )
        .filter("_own")
        .drop("_value", "_own", RANGE_BUCKET_COLUMN)
    )
