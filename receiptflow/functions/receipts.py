"""Column expressions for typed receipts."""

from functools import reduce
from math import inf, nan
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_fully_priced(items: Column) -> Column:
    """Check that ``items`` is non-null and every item has a finite price. Never returns null."""
    # Unlike a lambda, array_contains supports codegen. With no match, a null price makes it null.
    non_finite_checks = [
        F.array_contains(items["total_price_paid"], value) for value in (nan, inf, -inf)
    ]
    return F.coalesce(~reduce(or_, non_finite_checks), F.lit(False))


def sum_of_prices(prices: Column | str) -> Column:
    """Return the receipt total, 0 for no items. Prices are line totals, so quantity is ignored."""
    return F.aggregate(prices, F.lit(0.0), lambda total, price: total + price)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def to_message(
    store_id: Column, customer_id: Column, receipt_id: Column, items: Column
) -> Column:
    """Serialize a receipt to the topic's JSON format, including null fields."""
    receipt = F.struct(
        store_id.alias("store_id"),
        customer_id.alias("customer_id"),
        receipt_id.alias("receipt_id"),
        items.alias("items"),
    )
    return F.to_json(receipt, {"ignoreNullFields": "false"})
