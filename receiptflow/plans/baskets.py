"""Market-basket analysis. A basket is the set of items with a positive price in one receipt."""

from pyspark.sql import DataFrame, SparkSession

from receiptflow.operators.baskets import (
    affinity_groups,
    build_baskets,
    frequent_sets,
    pair_affinity,
)
from receiptflow.plans.common_sql import WITH_BASKETS
from receiptflow.sources.tables import read_table


def item_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confidence and lift for item pairs that co-occur in at least five baskets.

    A lift above 1 means the items sell together more often than expected by chance, making them
    candidates for adjacent shelf placement and joint promotions.
    """
    return pair_affinity(build_baskets(read_table(spark, folder, "receipts")))


ITEM_PAIR_AFFINITY_SQL = f"""{WITH_BASKETS}
    SELECT item_a, item_b, pair_count, pair_count / baskets_a AS confidence_a,
        pair_count / baskets_b AS confidence_b,
        confidence_a * (FROM all_baskets) / baskets_b AS lift
    FROM counted_pairs WHERE pair_count >= 5"""


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find itemsets of up to four items with at least 0.1% support and at least five baskets.

    These are product bundles that customers already buy together. Counts are exact.
    """
    return frequent_sets(build_baskets(read_table(spark, folder, "receipts")))


FREQUENT_ITEM_SETS_SQL = f"""{WITH_BASKETS},
    needed AS (SELECT greatest(5, ceil((FROM all_baskets) / 1000))),
    common AS (FROM bought JOIN item_baskets USING (item_id) WHERE n >= (FROM needed)),
    found (row_no, members) AS (
        SELECT row_no, [item_id] FROM common
        UNION ALL
        SELECT row_no, list_append(members, item_id) AS larger
        FROM found JOIN common USING (row_no)
        WHERE len(members) < 4 AND item_id > members[-1]
        QUALIFY count(*) OVER (PARTITION BY larger) >= (FROM needed)
    )
    SELECT array_to_string(members, ',') AS item_set, CAST(len(members) AS INT) AS set_size,
        count(*) AS basket_count, count(*) / (FROM all_baskets) AS support
    FROM found GROUP BY members"""


def item_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group items into connected components of the co-purchase graph.

    This clusters the catalog by shopping behavior. Each group is identified by its smallest
    item ID, and an item with no edges forms a singleton group.
    """
    return affinity_groups(build_baskets(read_table(spark, folder, "receipts")))


ITEM_AFFINITY_GROUPS_SQL = f"""{WITH_BASKETS},
    links AS (
        SELECT unnest([item_a, item_b]) AS item_id, unnest([item_b, item_a]) AS other
        FROM counted_pairs
        WHERE pair_count >= 3 AND 20 * pair_count >= baskets_a + baskets_b - pair_count
    ),
    reached (item_id, origin) AS (
        SELECT item_id, item_id FROM item_baskets
        UNION
        SELECT other, origin FROM reached JOIN links USING (item_id) WHERE other > origin
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT item_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""
