"""Count item co-occurrences without shuffling a row for each pair in each basket.

Each task multiplies its sparse basket-by-item matrix with its transpose, one small block of
baskets at a time, and emits only the non-zero cells. Python keeps no counts between blocks: Spark
partially aggregates the cells before the shuffle, in memory that it can spill. Shuffle size is
therefore bounded by the catalogue, not by the number or size of the baskets.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pair_counts(baskets: DataFrame, block_size: int = 250_000) -> DataFrame:
    """For each item pair, sum the ``weight`` of the baskets whose sorted ``items`` contain both.

    ``block_size`` is the approximate maximum length of the arrays that a task processes. It bounds
    task memory and has no effect on the result.
    """

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_basket_blocks(batches, block_size):
            yield from _upper_triangle(block, block_size)

    return (
        baskets.filter(F.size("items") > 1)
        .select("items", "weight")
        .mapInArrow(
            count_partition_pairs, "item_a bigint, item_b bigint, pair_count bigint"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("pair_count").alias("pair_count"))
    )


def _iter_basket_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches into blocks of about ``block_size`` items, without splitting baskets."""
    buffered_batches, buffered_item_count = [], 0
    for batch in batches:
        cumulative_items = buffered_item_count + np.cumsum(
            batch["items"].value_lengths().to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_items // block_size, prepend=0)) + 1),
        ]
        for start, end in pairwise(boundaries):
            yield pa.concat_batches(
                [*buffered_batches, batch.slice(start, end - start)]
            )
            buffered_batches = []
        buffered_batches.append(batch.slice(boundaries[-1]))
        buffered_item_count = (
            cumulative_items.max(initial=buffered_item_count) % block_size
        )
    if any(map(len, buffered_batches)):
        yield pa.concat_batches(buffered_batches)


def _upper_triangle(
    baskets: pa.RecordBatch, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the item co-occurrence matrix, a few rows at a time."""
    basket_sizes = baskets["items"].value_lengths().to_numpy()
    item_ids, item_codes = np.unique(
        baskets["items"].flatten().to_numpy(), return_inverse=True
    )
    weights = np.repeat(baskets["weight"].to_numpy(), basket_sizes)
    pairs_per_line = (
        np.repeat(np.cumsum(basket_sizes), basket_sizes)
        - np.arange(len(item_codes))
        - 1
    )
    sorted_indices = np.argsort(item_codes)
    sorted_indices = sorted_indices[pairs_per_line[sorted_indices] > 0]
    chunk_ids = np.cumsum(pairs_per_line[sorted_indices]) // block_size
    for left_indices in np.split(
        sorted_indices, np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        n_pairs = pairs_per_line[left_indices]
        right_indices = np.repeat(
            left_indices + 1 + n_pairs - np.cumsum(n_pairs), n_pairs
        ) + np.arange(n_pairs.sum())
        cells = (
            np.repeat(item_codes[left_indices] * len(item_ids), n_pairs)
            + item_codes[right_indices]
        )
        cells, counts = _sum_by_cell(
            cells, np.repeat(weights[left_indices], n_pairs), block_size
        )
        rows, columns = np.divmod(cells, len(item_ids))
        yield pa.record_batch(
            {
                "item_a": item_ids[rows],
                "item_b": item_ids[columns],
                "pair_count": counts,
            }
        )


def _sum_by_cell(
    cells: np.ndarray, weights: np.ndarray, block_size: int
) -> tuple[np.ndarray, ...]:
    min_cell = cells.min()
    if cells.max() - min_cell < block_size:
        dense_sums = np.bincount(cells - min_cell, weights)
        unique_cells = np.flatnonzero(dense_sums)
        return unique_cells + min_cell, dense_sums[unique_cells].astype(np.int64)
    unique_cells, inverse_indices = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse_indices, weights).astype(np.int64)
