"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size, not with its diameter, and no step collects a
node's full adjacency list in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.operators.skew import join_isolating_hot_keys
from receiptflow.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, its component's smallest node. Roots get no row of their own."""
    oriented_edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented_edges.filter(F.col("high") != F.col("low")), "edges")
    while edge_count := _count_unconverged_edges(edges):
        edges = materialize(
            _small_star(_large_star(edges, edge_count), edge_count), "edges"
        )
    return edges.toDF("node", "root")


def _with_min_neighbour(
    edges: DataFrame, join_key: str, neighbours: DataFrame, edge_count: int
) -> DataFrame:
    """Add each ``join_key`` node's minimum neighbour as ``lowest``, handling skew from hub nodes."""
    min_neighbours = neighbours.groupBy(F.col("node").alias(join_key)).agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("facts")
    )
    return join_isolating_hot_keys(edges, min_neighbours, join_key, 2 * edge_count)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.select(F.explode(F.array("high", "low")), "low").toDF(
        "node", "neighbour"
    )
    joined = _with_min_neighbour(edges, "low", neighbours, edge_count)
    return joined.select("high", F.col("lowest").alias("low"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbour(
        edges, "high", edges.toDF("node", "neighbour"), edge_count
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _count_unconverged_edges(edges: DataFrame) -> int:
    """Return the total edge count, or 0 once every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = (
        endpoints.groupBy("node")
        .agg(F.count("*"), F.sum("points_down"))
        .toDF("id", "edges", "down")
    )
    is_unconverged = (F.col("down") > 0) & (F.col("edges") > 1)
    edge_count, any_unconverged = degrees.agg(
        F.sum("down"), F.bool_or(is_unconverged)
    ).first()
    return edge_count if any_unconverged else 0
