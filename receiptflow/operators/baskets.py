"""Market basket analysis. All counts are exact, for baskets of any size."""

import math
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.binding import optimization_barrier
from receiptflow.operators.components import connected_components
from receiptflow.operators.cooccurrence import pair_counts
from receiptflow.operators.receipts import is_countable
from receiptflow.operators.skew import join_lookup
from receiptflow.workspace import materialize, run_concurrently

# Baskets with more items than this have infrequent items pruned before pairs are generated.
LARGE_BASKET_THRESHOLD = 500


class Baskets(NamedTuple):
    """Deduplicated baskets and their summary statistics.

    ``rows`` has ``items`` and ``weight`` per distinct basket; ``items`` has ``basket_count`` per item.
    ``total`` counts all baskets, including duplicates, and ``longest`` is the maximum basket size.
    """

    rows: DataFrame
    items: DataFrame
    total: int
    longest: int


def build_baskets(receipts: DataFrame) -> Baskets:
    """Build non-empty baskets from the distinct, positively priced items of countable receipts.

    Identical baskets are merged into one weighted row, so duplicates of a large one add no cost.
    """
    purchased_items = F.zip_with(
        "items.item_id",
        "items.total_price_paid",
        lambda item, price: F.when(price > 0, item),
    )
    weighted_baskets = (
        receipts.filter(is_countable())
        .groupBy(
            F.sort_array(F.array_distinct(F.array_compact(purchased_items))).alias(
                "items"
            )
        )
        .agg(F.count("*").alias("weight"))
    )
    baskets_df = materialize(weighted_baskets, "baskets").filter(F.size("items") > 0)
    basket_items = baskets_df.select(F.explode("items").alias("item_id"), "weight")
    item_counts = basket_items.groupBy("item_id").agg(
        F.sum("weight").alias("basket_count")
    )
    items, (total, max_size) = run_concurrently(
        receipts.sparkSession,
        lambda: materialize(item_counts, "items"),
        lambda: baskets_df.agg(F.sum("weight"), F.max(F.size("items"))).first(),
    )
    return Baskets(baskets_df, items, total or 0, max_size or 0)


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose ``pair_count`` is at least ``min_baskets``."""
    baskets_df = baskets.rows
    if baskets.longest > LARGE_BASKET_THRESHOLD:
        is_large = F.size("items") > LARGE_BASKET_THRESHOLD
        frequent_items = baskets.items.filter(F.col("basket_count") >= min_baskets)
        baskets_df = baskets_df.filter(~is_large).unionByName(
            _restrict_to_items(frequent_items, baskets_df.filter(is_large))
        )
    return pair_counts(baskets_df).filter(F.col("pair_count") >= min_baskets)


def pair_affinity(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for pairs that co-occur in at least ``min_baskets`` baskets."""
    pair_count = F.col("pair_count").cast("double")
    count_a = F.col("baskets_a").cast("double")
    count_b = F.col("baskets_b")
    return _count_pairs(baskets, min_baskets).select(
        "item_a",
        "item_b",
        "pair_count",
        (pair_count / count_a).alias("confidence_a"),
        (pair_count / count_b).alias("confidence_b"),
        (pair_count * baskets.total / (count_a * count_b)).alias("lift"),
    )


def affinity_groups(
    baskets: Baskets, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Group items into connected components, each identified by its smallest item id.

    Two items share an edge if they co-occur in at least ``min_baskets`` baskets and their Jaccard
    similarity is at least ``min_jaccard``.
    """
    intersection_size = F.col("pair_count")
    union_size = F.col("baskets_a") + F.col("baskets_b") - intersection_size
    edges = _count_pairs(baskets, min_baskets).filter(
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    roots = connected_components(edges, "item_a", "item_b")
    members = baskets.items.join(
        roots, F.col("item_id") == F.col("node"), "left"
    ).select("item_id", F.coalesce("root", "item_id").alias("group_id"))
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    return join_lookup(members, sizes, ["group_id"], "left").select(
        "item_id", "group_id", F.coalesce("size", F.lit(1)).alias("group_size")
    )


def frequent_sets(
    baskets: Baskets,
    max_size: int = 4,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Find itemsets of up to ``max_size`` items that meet ``min_support`` and ``min_baskets``.

    Itemsets are extended one item at a time, using only a basket's known frequent extensions.
    MLlib's FP-growth has no maximum itemset size, so a few duplicates of one long receipt would
    make it enumerate every subset of that receipt.
    """
    min_count = max(min_baskets, math.ceil(baskets.total * min_support))

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return counts.toDF("members", "basket_count").filter(
            F.col("basket_count") >= min_count
        )

    levels = [filter_frequent(baskets.items.select(F.array("item_id"), "basket_count"))]
    # Each row is an itemset prefix found in a basket, plus the later items that could extend it.
    prefixes = baskets.rows.withColumn("members", F.array().cast("array<bigint>"))
    counts = frequent_pairs(baskets, min_count).select(
        F.array("item_a", "item_b"), "pair_count"
    )
    for size in range(2, max_size + 1):
        if size > 2:
            prefixes = _keep_frequent_extensions(_extend_itemsets(prefixes), levels[-1])
            counts = (
                _extend_itemsets(_extend_itemsets(prefixes))
                .groupBy("members")
                .agg(F.sum("weight"))
            )
        levels.append(materialize(filter_frequent(counts), "frequent-sets"))
    return reduce(DataFrame.union, levels).select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("item_set"),
        F.size("members").alias("set_size"),
        "basket_count",
        F.try_divide("basket_count", F.lit(baskets.total)).alias("support"),
    )


def _restrict_to_items(items: DataFrame, baskets_df: DataFrame) -> DataFrame:
    """Filter each distinct basket in ``baskets_df`` to the items present in ``items``."""
    keyed_baskets = baskets_df.withColumn("basket", F.sha2(F.to_json("items"), 256))
    basket_items = keyed_baskets.select(
        "basket", "weight", F.explode("items").alias("item_id")
    )
    return (
        join_lookup(basket_items, items, ["item_id"], "left_semi")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
        .drop("basket")
    )


def _count_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    pairs = frequent_pairs(baskets, min_baskets)
    for suffix in "ab":
        counts = baskets.items.toDF(f"item_{suffix}", f"baskets_{suffix}")
        pairs = join_lookup(pairs, counts, [f"item_{suffix}"])
    return pairs


def _keep_frequent_extensions(prefixes: DataFrame, next_level: DataFrame) -> DataFrame:
    """Prune ``items`` to those that extend ``members`` to a frequent itemset in ``next_level``."""
    prefix = F.slice("members", 1, F.size("members") - 1).alias("members")
    extensions = next_level.groupBy(prefix).agg(
        F.sort_array(F.collect_list(F.element_at("members", -1))).alias("extensions")
    )
    pruned_items = optimization_barrier(F.array_intersect("extensions", "items"))
    return (
        join_lookup(prefixes, extensions, ["members"], lookup_size=next_level.count())
        .select("members", pruned_items.alias("items"), "weight")
        .filter(F.size("items") > 1)
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("*", F.posexplode("items").alias("place", "item")).select(
        F.array_append("members", F.col("item")).alias("members"),
        F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
        "weight",
    )
