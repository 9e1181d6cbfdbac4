"""Build receipts from raw text drafts: parse fields, assign ids and nest line items."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.numbers import is_finite, parse_decimal, parse_integer
from receiptflow.functions.receipts import matching_condition_names
from receiptflow.operators.skew import assign_range_buckets, with_preceding_aggregate
from receiptflow.workspace import materialize

FIRST_RECEIPT_ID = 100_001
HEADER_IDS = ("store_id", "customer_id", "receipt_id")


class AssembledDrafts(NamedTuple):
    receipts: DataFrame
    rejected_drafts: DataFrame
    orphan_lines: DataFrame


def coerce_headers(drafts: DataFrame) -> DataFrame:
    """Parse the three header ids as integers, and list those that fail in ``bad_fields``."""
    parsed = drafts.withColumns(
        {name: parse_integer(F.col(name)) for name in HEADER_IDS}
    )
    invalid_fields = matching_condition_names(
        {name: F.isnull(name) for name in HEADER_IDS}
    )
    return parsed.withColumn("bad_fields", F.array_join(invalid_fields, ","))


def price_lines(item_orders: DataFrame) -> DataFrame:
    """Parse each line's numeric fields and compute its total as unit price times quantity."""
    parsed = item_orders.withColumns(
        {
            "item_id": parse_integer(F.col("item_id")),
            "quantity": parse_integer(F.col("quantity")),
            "unit_price": parse_decimal(F.col("unit_price")),
        }
    )
    return parsed.withColumn(
        "total_price_paid", F.col("unit_price") * F.col("quantity")
    )


def assign_receipt_ids(
    drafts: DataFrame, first_id: int = FIRST_RECEIPT_ID
) -> DataFrame:
    """Replace null, empty or ``0`` receipt ids with consecutive ids in ``draft_id`` order."""
    raw_id = F.col("receipt_id")
    flagged = drafts.withColumn("unnumbered", raw_id.isNull() | raw_id.isin("", "0"))
    ranked = with_preceding_aggregate(
        assign_range_buckets(flagged, ["draft_id"]),
        "earlier",
        F.sum,
        F.lit(1),
        keys=["unnumbered"],
        order=["draft_id"],
    )
    generated_id = (F.coalesce("earlier", F.lit(0)) + first_id).cast("string")
    receipt_id = F.when(F.col("unnumbered"), generated_id).otherwise(raw_id)
    return ranked.withColumn("receipt_id", receipt_id).select(drafts.columns)


def assemble_receipts(
    drafts: DataFrame, item_orders: DataFrame, first_id: int = FIRST_RECEIPT_ID
) -> AssembledDrafts:
    """Assign ids, parse drafts and nest their lines. Any invalid field or line rejects a draft.

    Lines are collected only for accepted drafts, each of which becomes one message.
    """
    lines = price_lines(item_orders)
    is_valid_line = F.isnotnull("item_id") & F.coalesce(
        is_finite(F.col("total_price_paid")), F.lit(False)
    )
    invalid_line_counts = (
        lines.filter(~is_valid_line)
        .groupBy("draft_id")
        .agg(F.count("*").alias("bad_lines"))
    )
    numbered = assign_receipt_ids(drafts, first_id).withColumn(
        "entered", F.struct(*HEADER_IDS)
    )
    validated = (
        coerce_headers(numbered)
        .join(invalid_line_counts, "draft_id", "left")
        .fillna({"bad_lines": 0})
    )
    headers = materialize(validated, "headers")
    is_accepted = (F.col("bad_fields") == "") & (F.col("bad_lines") == 0)
    item = F.struct("item_id", "quantity", "total_price_paid").alias("item")
    line = F.when(F.isnotnull("line_id"), F.struct("line_id", item))
    receipts = (
        headers.filter(is_accepted)
        .join(lines, "draft_id", "left")
        .groupBy("draft_id", *HEADER_IDS)
        .agg(F.sort_array(F.collect_list(line))["item"].alias("items"))
    )
    return AssembledDrafts(
        receipts,
        headers.filter(~is_accepted).select(
            "draft_id", "entered.*", "bad_fields", "bad_lines"
        ),
        item_orders.join(drafts, "draft_id", "left_anti"),
    )
