"""Tests that pair counting uses bounded memory per task, regardless of the number of baskets."""

import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

from receiptflow.operators.baskets import Baskets, pair_affinity
from receiptflow.operators.cooccurrence import _iter_basket_blocks
from receiptflow.operators.recommendations import associations
from tests.compare import assert_same_rows

AISLES, CHOICES, COUNT = 10, 5, 200_000
MAX_BYTES = 50_000_000


@pytest.fixture
def many_baskets(spark):
    """Return a single partition of baskets, each containing one item from every aisle."""
    items = [
        aisle * CHOICES + F.pmod(F.xxhash64("id", F.lit(aisle)), CHOICES)
        for aisle in range(AISLES)
    ]
    baskets_df = spark.range(COUNT, numPartitions=1).select(
        F.array(*items).cast("array<bigint>").alias("items"),
        F.lit(1).cast("long").alias("weight"),
    )
    item_counts_df = (
        baskets_df.select(F.explode("items").alias("item_id"))
        .groupBy("item_id")
        .count()
    )
    return Baskets(
        baskets_df, item_counts_df.toDF("item_id", "basket_count"), COUNT, AISLES
    )


@pytest.fixture
def task_peak(spark, monkeypatch):
    """Return an accumulator tracking the peak Python memory, in bytes, of any mapInArrow task."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    peak_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_with_tracemalloc(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_bytes.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, run_with_tracemalloc, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)
    return peak_bytes


def test_pair_affinity_uses_bounded_memory(many_baskets, task_peak):
    pairs = pair_affinity(many_baskets).collect()
    assert sum(row.pair_count for row in pairs) == COUNT * AISLES * (AISLES - 1) // 2
    assert 0 < task_peak.value < MAX_BYTES


def test_associations_use_bounded_memory(many_baskets, task_peak):
    items_with_pair = F.concat("items", F.array(F.lit(100), F.lit(101)))
    items = F.when(F.rand(0) < 0.01, items_with_pair).otherwise(F.col("items"))
    associations_df = associations(
        many_baskets._replace(rows=many_baskets.rows.withColumn("items", items))
    )
    assert_same_rows(
        associations_df.select("item_id", "candidate"), [(100, 101), (101, 100)]
    )
    assert 0 < task_peak.value < MAX_BYTES


@pytest.mark.parametrize("cuts", [[0, 60], [0, 0, 1, 5, 5, 31, 60, 60], range(61)])
def test_blocks_are_bounded_and_never_split_baskets_for_any_batch_boundaries(cuts):
    sizes = [*np.random.default_rng(0).integers(2, 7, 58), 45, 2]
    baskets = pa.record_batch({"items": [list(range(size)) for size in sizes]})
    blocks = list(
        _iter_basket_blocks((baskets[start:end] for start, end in pairwise(cuts)), 20)
    )
    assert pa.concat_batches(blocks) == baskets
    assert all(
        len(block) and len(block["items"][:-1].flatten()) < 20 for block in blocks
    )
