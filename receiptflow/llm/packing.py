"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces of equal length are
interchangeable, so best-fit decreasing runs on their counts. This packs the whole corpus using a
plan whose size depends only on the capacity. Each piece is then assigned to a planned slot by its
rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.llm.numbering import number_rows_by_group
from receiptflow.workspace import materialize

CAPACITY = 4096


class SlotAllocation(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences.

    Covers pieces of ``length`` with ranks in ``[first_rank, end_rank)``. Each sequence from
    ``first_sequence`` onward receives ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotAllocation]:
    """Apply best-fit decreasing to runs of sequences with the same remaining capacity.

    Each length adds at most three runs, and filling a run at least halves its free space, so the
    plan has fewer than ``3 * capacity * (log2(capacity) + 2)`` rows for any number of pieces.
    """
    runs: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_remaining := num_pieces - num_placed:
            if (best_fit_index := bisect_left(runs, (length,))) < len(runs):
                free_space, first_sequence, run_size = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = num_sequences
                run_size = -(-num_remaining // (capacity // length))
                num_sequences += run_size
            per_sequence = min(free_space // length, num_remaining)
            num_used = min(run_size, num_remaining // per_sequence)
            yield SlotAllocation(
                length,
                num_placed,
                num_placed + num_used * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            num_placed += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < run_size:
                insort(
                    runs, (free_space, first_sequence + num_used, run_size - num_used)
                )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as returned
    by ``tokenize_into_pieces``. It is evaluated once. Extra columns go through one shuffle, so drop
    the token ids first if you only need the layout. Existing ``sequence_id`` and ``offset`` columns
    are overwritten.

    Duplicate rows and null ids get their own slots. Pieces of equal length are ranked by a hash of
    ``doc_id`` and ``piece``, so the layout does not depend on partitioning. Empty input yields an
    empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        pieces.groupBy("length").count().orderBy("length").take(capacity + 1)
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan_rows = [allocation._asdict() for allocation in plan_slots(histogram, capacity)]
    schema = pa.schema((name, pa.int64()) for name in SlotAllocation._fields)
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan_rows, schema))

    ranked = number_rows_by_group(pieces, F.col("length"), F.struct("doc_id", "piece"))
    rank = F.col("number")
    join_condition = (
        (F.col("group") == plan.length)
        & (rank >= plan.first_rank)
        & (rank < plan.end_rank)
    )
    slot_index = rank - plan.first_rank
    sequence_index = F.call_function("div", slot_index, plan.per_sequence)
    return ranked.join(F.broadcast(plan), join_condition).select(
        "row.*",
        (plan.first_sequence + sequence_index).alias("sequence_id"),
        (plan.first_offset + slot_index % plan.per_sequence * plan.length).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` in order, with its pieces' ``offsets`` and ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
