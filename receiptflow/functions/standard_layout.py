"""Fast path for messages in the exact layout that the producers' serializers emit.

JSON parsing dominates every job that reads the topics, and over 90% of messages have the receipt
schema's fields, in order, with plain numbers. A single regex validates such a message, and the
fields needed for totals can then be extracted in half the time of a full parse.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit digit counts so numbers fit their column types (18 digits for bigint, 9 for int) and
# are accepted by any parser.
_ID_PATTERN = r"[1-9]\d{0,17}+"
_QUANTITY_PATTERN = r"-?+[1-9]\d{0,8}+"
_PRICE_PATTERN = rf"-?+(?:{_ID_PATTERN}|0)\.\d{{1,30}}+"
_ITEM_PATTERN = rf'\{{"item_id": {_ID_PATTERN}, "quantity": {_QUANTITY_PATTERN}, "total_price_paid": {_PRICE_PATTERN}\}}'
_SPACED_RECEIPT_PATTERN = (
    rf'\{{"store_id": {_ID_PATTERN}, "customer_id": (?:{_ID_PATTERN}|null), "receipt_id": {_ID_PATTERN}, '
    rf'"items": \[(?:{_ITEM_PATTERN}(?:, {_ITEM_PATTERN})*+)?\]\}}'
)
_RECEIPT_PATTERN = (
    rf"\A(?:{_SPACED_RECEIPT_PATTERN}|{_SPACED_RECEIPT_PATTERN.replace(' ', '')})\z"
)


def matches(text: Column) -> Column:
    """Check for the standard layout, which the other functions here require. Never returns null."""
    return F.coalesce(text.rlike(_RECEIPT_PATTERN), F.lit(False))


def store_id(text: Column) -> Column:
    return F.substring_index(F.substring_index(text, ",", 1), ":", -1).try_cast(
        "bigint"
    )


def has_items(text: Column) -> Column:
    return ~text.endswith("[]}")


def item_count(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("{"))) - 1


def prices(text: Column) -> Column:
    price_literals = F.regexp_extract_all(
        text, F.lit(r'"total_price_paid":([^}]++)'), 1
    )
    return price_literals.try_cast("array<double>")
