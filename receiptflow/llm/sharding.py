"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by a hash of its name and the row key, scaled by its subtree's
weight, and the highest score is selected. See straw buckets in Weil et al., "CRUSH" (2006). Scores
do not depend on siblings, so rows only move into or out of a subtree whose weight has changed.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.binding import bind
from receiptflow.llm.numbering import number_rows_by_group

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the layout tree. It receives rows in proportion to its ``weight``; 0 drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build ``num_shards`` equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so its other shards also receive some rows from other regions.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. All null keys map to the same shard."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    if any(shard.weight < 0 for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    schema = "array<int>"
    for _ in _LEVELS:
        schema = f"array<struct<name: string, weight: double, children: {schema}>>"
    tree = _build_subtrees([shard for shard in layout if shard.weight], _LEVELS)
    children = F.from_json(F.lit(json.dumps(tree)), schema)
    for level in _LEVELS:
        selected_child = _select_weighted_child(children, level, key.cast("string"))
        children = selected_child["children"]
    return selected_child["name"].cast("int")


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on ``key`` and the layout, so null, empty, long or duplicate texts do not
    affect it. Slots are ordered by a hash of the key, giving each shard a deterministic
    pseudo-random order. Rows with equal keys, including null, get consecutive slots in one shard.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input
    returns no rows. ``df`` is scanned twice (first for the key only) and must be deterministic.
    """
    numbered_df = number_rows_by_group(
        df.drop("shard", "slot"), shard_for_key(F.col(key), layout), F.col(key)
    )
    return numbered_df.select(
        "row.*", F.col("group").alias("shard"), F.col("number").alias("slot")
    )


def write_shards(
    df: DataFrame,
    path: str,
    layout: Sequence[Shard],
    key: str = "doc_id",
    rows_per_file: int = 100_000,
) -> None:
    """Write ``df`` to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    Each shard is written by multiple tasks, each handling one or more ranges of ``rows_per_file`` slots.
    """
    slot_range = F.floor(F.col("slot") / rows_per_file)
    sharded_df = assign_shards(df, layout, key).repartition("shard", slot_range)
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _build_subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    if not levels:
        return []
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[str(getattr(shard, levels[0]))].append(shard)
    return [
        {
            "name": name,
            "weight": float(sum(shard.weight for shard in node_shards)),
            "children": _build_subtrees(node_shards, levels[1:]),
        }
        for name, node_shards in sorted(shards_by_node.items())
    ]


def _select_weighted_child(children: Column, level: str, key: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(level), child["name"], key), 12
        )
        return F.struct(
            F.ln((hash_bits + 0.5) / 2.0**52) / child["weight"], index.alias("place")
        )

    return bind(
        children,
        lambda nodes: nodes[F.array_max(F.transform(nodes, score_child))["place"]],
    )
