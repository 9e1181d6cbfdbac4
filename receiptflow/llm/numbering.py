"""Assign row numbers within each group without sorting a whole group in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.operators.skew import RANGE_BUCKET_COLUMN, with_preceding_aggregate


def number_rows_by_group(
    df: DataFrame, group_key: Column, order_key: Column
) -> DataFrame:
    """Return each ``row`` as a struct, with its ``group`` and a consecutive 0-based ``number``.

    Rows are numbered within each group by a hash of ``order_key``. The hash range is split into two
    buckets per shuffle partition, so even a single group is spread across all tasks. Each bucket is
    sorted independently and offset by the row count of the preceding buckets, so the result does
    not depend on the number of buckets.
    """
    num_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_hash = F.shiftrightunsigned(F.xxhash64(order_key), 32)
    bucketed = df.select(
        F.struct("*").alias("row"),
        group_key.alias("group"),
        F.struct(order_hash, order_key).alias("order"),
        F.shiftright(order_hash * num_buckets, 32).alias(RANGE_BUCKET_COLUMN),
    )
    numbered = with_preceding_aggregate(
        bucketed, "number", F.sum, F.lit(1), keys=["group"], order=["order"]
    )
    return numbered.select(
        "row", "group", F.coalesce("number", F.lit(0)).alias("number")
    )
