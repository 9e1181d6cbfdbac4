"""Validate, flatten and serialize typed receipts. All operators are row-wise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.numbers import is_finite
from receiptflow.functions.receipts import (
    is_fully_priced,
    matching_condition_names,
    sum_of_prices,
    to_message,
)

# Counting prices rather than item structs lets the Parquet reader prune the other nested fields.
_ITEM_PRICES_COLUMN = "items.total_price_paid"


def is_countable() -> Column:
    """Return whether a receipt can be totalled: it has a store and a finite price on every item."""
    return F.col("store_id").isNotNull() & is_fully_priced(F.col("items"))


def with_amounts(receipts: DataFrame) -> DataFrame:
    """Add ``item_count`` and ``amount``. The amount is null unless every price is finite."""
    amount = F.when(is_fully_priced(F.col("items")), sum_of_prices(_ITEM_PRICES_COLUMN))
    return receipts.withColumns(
        {"item_count": F.array_size(_ITEM_PRICES_COLUMN), "amount": amount}
    )


def filter_countable_receipts(receipts: DataFrame) -> DataFrame:
    """Keep receipts that can be totalled, and add ``has_items``, ``item_count`` and ``amount``."""
    item_count = F.array_size(_ITEM_PRICES_COLUMN)
    return receipts.filter(is_countable()).withColumns(
        {
            "has_items": item_count > 0,
            "item_count": item_count,
            "amount": sum_of_prices(_ITEM_PRICES_COLUMN),
        }
    )


def explode_line_items(receipts: DataFrame) -> DataFrame:
    """Explode each countable receipt into one row per item, numbered from 1 in ``item_no``."""
    header_columns = [name for name in receipts.columns if name != "items"]
    return (
        receipts.filter(is_countable())
        .select(*header_columns, F.posexplode("items").alias("place", "item"))
        .select(*header_columns, (F.col("place") + 1).alias("item_no"), "item.*")
    )


def with_validation_result(receipts: DataFrame) -> DataFrame:
    """Validate against the full receipt model, adding all failure ``reasons`` and ``accepted``."""

    def any_item_missing(field_name: str) -> Column:
        return F.exists(
            "items", lambda item: item.isNotNull() & item[field_name].isNull()
        )

    reasons = matching_condition_names(
        {
            "missing_store_id": F.isnull("store_id"),
            "missing_customer_id": F.isnull("customer_id"),
            "missing_receipt_id": F.isnull("receipt_id"),
            "missing_items": F.isnull("items"),
            "bad_items": F.exists("items", F.isnull),
            "missing_item_id": any_item_missing("item_id"),
            "missing_quantity": any_item_missing("quantity"),
            "missing_total_price_paid": any_item_missing("total_price_paid"),
            "non_finite_price": F.exists(
                _ITEM_PRICES_COLUMN, lambda price: ~is_finite(price)
            ),
        }
    )
    return receipts.withColumn("reasons", reasons).withColumn(
        "accepted", F.size("reasons") == 0
    )


def with_json_message(receipts: DataFrame) -> DataFrame:
    """Add ``message``, the receipt serialized in the topic's JSON format."""
    fields = map(F.col, ("store_id", "customer_id", "receipt_id", "items"))
    return receipts.withColumn("message", to_message(*fields))
