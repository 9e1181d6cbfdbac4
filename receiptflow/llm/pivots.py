"""Link 64-bit fingerprints within a Hamming distance threshold using pivot-based filtering.

Each fingerprint's distances to fixed reference fingerprints (pivots) are precomputed. By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower
bound on their distance, which prunes nearly every pair. The remaining pairs are verified exactly.

Comparisons run within a single task, so fingerprints are first partitioned into cells. Given k + 1
disjoint bands of bits, two fingerprints at distance k match on at least one band and so share a
cell. Oversized cells are split recursively on the bits that still vary within them. Cell size stays
bounded regardless of corpus size or near-duplicate cluster size, and no links are lost.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.operators.skew import join_lookup
from receiptflow.workspace import materialize

PIVOT_COUNT = 32
CELL_SIZE = 1024
_CELL_KEY_COLUMNS = ["mask", "masked"]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct values of the ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance``, but each task
    returns only a spanning forest of the pairs it verified.
    """
    if not 0 <= max_distance <= 12:
        raise ValueError(
            "max_distance must be from 0 to 12; beyond that unrelated texts link"
        )
    num_bands = max_distance + 1
    # A cell larger than this has at least one varying bit per band, so splitting shrinks it.
    cell_size = max(cell_size, 2**max_distance)
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    signed_masks = np.array(initial_masks, np.uint64).view(np.int64)
    members = _assign_to_cells(fingerprints.withColumn("masks", F.lit(signed_masks)))
    cells = []
    while True:
        oversized_cells = materialize(
            _find_oversized_cells(members, cell_size, num_bands), "crowded-cells"
        )
        num_oversized = oversized_cells.count()
        small_cell_members = join_lookup(
            members,
            oversized_cells.select(_CELL_KEY_COLUMNS),
            _CELL_KEY_COLUMNS,
            "left_anti",
            num_oversized,
        )
        cells.append(
            small_cell_members.groupBy(_CELL_KEY_COLUMNS).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        if not num_oversized:
            break
        reassigned = _assign_to_cells(
            join_lookup(
                members,
                oversized_cells,
                _CELL_KEY_COLUMNS,
                lookup_size=num_oversized * num_bands,
            )
        )
        members = materialize(reassigned.distinct(), "cell-members")
    candidate_cells = (
        reduce(DataFrame.union, cells).filter(F.size("members") > 1).select("members")
    )
    return candidate_cells.mapInArrow(
        partial(_link_cells, max_distance), "one bigint, other bigint"
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances from each pivot to the fingerprints, one row per pivot.

    The pivots are Walsh codes. Any two differ in half their bits, so no row is redundant.
    """
    bits = np.arange(64, dtype=np.uint64)
    parities = np.bitwise_count(bits[:PIVOT_COUNT, None] & bits) & np.uint64(1)
    pivots = np.bitwise_or.reduce(parities << bits, axis=1)
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]).view(
        np.int8
    )


def _assign_to_cells(members: DataFrame) -> DataFrame:
    exploded = members.select("fingerprint", F.explode("masks").alias("mask"))
    return exploded.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_oversized_cells(
    members: DataFrame, cell_size: int, num_bands: int
) -> DataFrame:
    """Return cells larger than ``cell_size``, with the ``masks`` used to split them.

    Each mask covers the cell's constant bits and one band of its varying bits.
    """
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    cells = members.groupBy(_CELL_KEY_COLUMNS).agg(
        F.count("*").alias("size"), varying_mask.alias("varying")
    )
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda bit, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.bitwise_not("varying"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask)
    return cells.filter(F.col("size") > cell_size).select(
        *_CELL_KEY_COLUMNS, masks.alias("masks")
    )


def _link_cells(max_distance: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "members", 2**16):
        members = chunk["members"]
        fingerprints, nodes = np.unique(
            members.flatten().to_numpy(), return_inverse=True
        )
        cell_ids = np.repeat(np.arange(len(members)), members.value_lengths())
        roots = _find_component_roots(
            fingerprints.view(np.uint64), nodes, cell_ids, max_distance
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )


def _find_component_roots(
    fingerprints: np.ndarray, nodes: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, using verified pairs within cells."""
    pivot_distances = compute_pivot_distances(fingerprints)
    # Sort by cell and distance to the first pivot, so each member's candidates directly follow it.
    sort_keys = cell_ids * 128 + pivot_distances[0][nodes]
    order = np.argsort(sort_keys)
    nodes, sort_keys = nodes[order], sort_keys[order]
    candidate_counts = (
        sort_keys.searchsorted(sort_keys + max_distance, "right")
        - np.arange(len(nodes))
        - 1
    )
    roots = np.arange(len(fingerprints))
    for offset in range(1, candidate_counts.max() + 1):
        active_indices = np.flatnonzero(candidate_counts >= offset)
        left = nodes[active_indices]
        right = nodes[active_indices + offset]
        for distances in np.array_split(pivot_distances[1:], 8):
            lower_bounds = np.abs(distances[:, left] - distances[:, right])
            is_candidate = lower_bounds.max(axis=0) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        _union_components(roots, left[is_match], right[is_match])
    return roots


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
