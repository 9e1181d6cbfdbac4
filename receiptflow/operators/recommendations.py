"""Recommend items that a customer has not bought yet.

An item's score is its overall popularity plus its affinity with the customer's purchases. Two items
have affinity when they co-occur in baskets significantly more often than expected by chance.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptflow.operators.baskets import Baskets, build_baskets, frequent_pairs
from receiptflow.operators.receipts import explode_line_items
from receiptflow.operators.skew import (
    assign_range_buckets,
    join_lookup,
    with_preceding_aggregate,
)
from receiptflow.workspace import materialize, run_concurrently

# Thresholds for treating an item pair as an association rather than noise.
MIN_SHARED_BASKETS = 4
MIN_LIFT = 1.5
MIN_STANDARD_ERRORS = 6
MIN_AFFINITY = 0.02
# Added to an item's basket count to shrink the affinities of rarely sold items towards zero.
SHRINKAGE = 10

_CANDIDATES_SCHEMA = (
    "array<struct<candidate: bigint, popularity: double, pull: double>>"
)


def associations(baskets: Baskets) -> DataFrame:
    """Compute the affinity (``pull``) from each item to its associated candidates.

    Affinity is the fraction of the item's baskets that contain the candidate, in excess of chance.
    An item's affinities sum to less than its mean basket size, so ``MIN_AFFINITY`` bounds the
    number of candidates per item.
    """
    weighted_pair_count = (F.size("items") - 1) * F.col("weight").cast("double")
    item_stats = materialize(
        baskets.rows.withColumn("partners", weighted_pair_count)
        .withColumn("item_id", F.explode("items"))
        .groupBy("item_id")
        .agg(F.sum("weight").alias("baskets"), F.sum("partners").alias("partners")),
        "exposure",
    )
    directed_pairs = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("candidate")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("candidate")),
    )
    observed = F.col("pair_count")
    pairs = frequent_pairs(baskets, MIN_SHARED_BASKETS)
    pairs = join_lookup(
        pairs.select(F.inline(directed_pairs), observed), item_stats, ["item_id"]
    )
    total_pairs = item_stats.agg(F.sum("partners")).first()[0] or 1.0
    marginal_probabilities = item_stats.select(
        F.col("item_id").alias("candidate"),
        (F.col("partners") / total_pairs).alias("chance"),
    )
    expected = F.col("partners") * F.col("chance")
    return (
        join_lookup(pairs, marginal_probabilities, ["candidate"])
        .filter(observed > MIN_LIFT * expected)
        .filter(observed - expected > MIN_STANDARD_ERRORS * F.sqrt(expected))
        .withColumn("pull", (observed - expected) / (F.col("baskets") + SHRINKAGE))
        .filter(F.col("pull") >= MIN_AFFINITY)
        .select("item_id", "candidate", "pull")
    )


def recommend_items(receipts: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend each customer's ``top_n`` items among those bought only by other customers.

    An item with no affinity is scored on popularity alone, so scoring just the associated and most
    popular items gives the same ranking as scoring the whole catalogue for every customer.
    """
    receipts = receipts.filter(F.isnotnull("customer_id"))
    purchase_counts = (
        explode_line_items(receipts)
        .filter(F.isnotnull("item_id") & (F.col("total_price_paid") > 0))
        .groupBy("customer_id", "item_id")
        .agg(F.count("*").alias("times"))
    )

    def materialize_purchases_and_ranks() -> tuple[DataFrame, DataFrame]:
        purchases = materialize(purchase_counts, "purchases")
        return purchases, materialize(_rank_by_popularity(purchases), "charts")

    (purchases, popularity_ranks), affinities = run_concurrently(
        receipts.sparkSession,
        materialize_purchases_and_ranks,
        lambda: materialize(associations(build_baskets(receipts)), "associations"),
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "candidate"
    )
    return (
        _score_candidates(purchases, affinities, popularity_ranks, top_n)
        .withColumn("rec_rank", F.row_number().over(rank_window))
        .filter(F.col("rec_rank") <= top_n)
        .select("customer_id", "rec_rank", F.col("candidate").alias("item_id"))
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank items by ``popularity``, their share of customer-item pairs. ``place`` is 1-based."""
    sort_columns = ["negated", "candidate"]
    item_popularity = (
        purchases.groupBy(F.col("item_id").alias("candidate"))
        .agg((F.count("*") / max(purchases.count(), 1)).alias("popularity"))
        .withColumn("negated", -F.col("popularity"))
    )
    bucketed = assign_range_buckets(item_popularity, sort_columns)
    ranked = with_preceding_aggregate(
        bucketed, "ahead", F.sum, F.lit(1), keys=[], order=sort_columns
    )
    rank = F.coalesce("ahead", F.lit(0)) + 1
    return ranked.select("candidate", "popularity", rank.alias("place"))


def _score_candidates(
    purchases: DataFrame, affinities: DataFrame, popularity_ranks: DataFrame, top_n: int
) -> DataFrame:
    """Compute the ``score`` of each unpurchased item that could be in a customer's ``top_n``.

    A customer has one row per purchased item, so even the most active account is a small group,
    and all steps here share one shuffle by customer.
    """
    customer_window = Window.partitionBy("customer_id")
    # Rows fan out after this shuffle, so AQE must not coalesce its small partitions.
    num_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    customer_items = purchases.repartition(num_partitions, "customer_id").select(
        "customer_id",
        "item_id",
        (F.col("times") / F.sum("times").over(customer_window)).alias("weight"),
        F.count("*").over(customer_window).alias("owned"),
        F.row_number().over(customer_window.orderBy("item_id")).alias("nth"),
    )
    catalogue_size = popularity_ranks.count()
    rank_offset = F.col("place") - top_n
    affinity_candidates = (
        join_lookup(
            affinities, popularity_ranks, ["candidate"], lookup_size=catalogue_size
        )
        .groupBy("item_id")
        .agg(
            F.collect_list(F.struct("candidate", "popularity", "pull")).alias("pulled")
        )
    )
    # Distribute the most popular items over a customer's rows: ``top_n``, plus one per purchased
    # item. At least ``top_n`` are unpurchased, so any candidate scoring below the last is pruned.
    popular_candidates = (
        popularity_ranks.withColumn("pull", F.lit(0.0))
        .groupBy(F.greatest(rank_offset, F.lit(1)).alias("nth"))
        .agg(
            F.collect_list(F.struct("candidate", "popularity", "pull")).alias("charted")
        )
    )
    score_thresholds = popularity_ranks.select(
        rank_offset.alias("owned"), F.col("popularity").alias("to_beat")
    )
    customer_items = join_lookup(
        customer_items, affinity_candidates, ["item_id"], "left", affinities.count()
    )
    customer_items = join_lookup(
        customer_items, popular_candidates, ["nth"], "left", catalogue_size
    )
    customer_items = join_lookup(
        customer_items, score_thresholds, ["owned"], "left", catalogue_size
    ).fillna({"to_beat": 0})
    purchased_item_mask = F.array(
        F.struct("item_id", F.lit(0.0), F.lit(-math.inf))
    ).cast(_CANDIDATES_SCHEMA)
    candidates = F.concat(
        F.coalesce("pulled", F.array()),
        F.coalesce("charted", F.array()),
        purchased_item_mask,
    )
    score = F.max("popularity") + F.sum(F.col("pull") * F.col("weight"))
    return (
        customer_items.select("customer_id", "weight", "to_beat", F.inline(candidates))
        .groupBy("customer_id", "candidate")
        .agg(score.alias("score"), F.max("to_beat").alias("to_beat"))
        .filter(F.col("score") >= F.col("to_beat"))
    )
