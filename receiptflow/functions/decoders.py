"""Decoders that turn message bytes into a typed receipt and a validation result.

A valid message needs a store id and a finite price on every item. Any other field that is missing
or has the wrong type is set to null.
"""

from collections.abc import Callable
from functools import partial
from math import inf
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from receiptflow.functions import json_values as json
from receiptflow.functions.binding import bind
from receiptflow.functions.receipts import is_fully_priced
from receiptflow.schemas import RECEIPT_STRUCT

# The receipt schema with variant fields, so each value can have any type.
_VARIANT_HEADER_SCHEMA = "store_id variant, customer_id variant, receipt_id variant"
_VARIANT_ITEMS_SCHEMA = (
    "array<struct<item_id variant, quantity variant, total_price_paid variant>>"
)
_VARIANT_PRICES_SCHEMA = "array<struct<total_price_paid variant>>"

# An unquoted NaN or Infinity price would fail parsing and mask the more specific error, so it
# is replaced with a sentinel string that no producer emits.
_NON_FINITE_PRICE_PATTERN = (
    r'"total_price_paid"[ \t\r\n]*:[ \t\r\n]*(?:NaN|-?Infinity)\b'
)
_NON_FINITE_SENTINEL = "\ufdd0not finite"
_QUOTED_STORE_ID_PATTERN = r"\A[0-9]+\z"
_QUOTED_PRICE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


class Decoder(NamedTuple):
    """Two-step decoder: ``judge`` validates bytes and returns a struct of ``reason``, ``repaired``,
    ``store_id``, ``prices`` and ``parsed``; ``complete`` builds the typed receipt from that struct.

    Totals need only the first step. ``reason`` is null for a valid message. If ``reads_json`` is
    set, messages in the standard layout bypass the decoder because they are known to be valid.
    """

    judge: Callable[[Column], Column]
    complete: Callable[[Column], Column] = itemgetter("parsed")
    reads_json: bool = False


def make_column_decoder(parse: Callable[[Column], Column]) -> Decoder:
    """Build a decoder for another wire format from an expression that parses it.

    ``parse`` returns a struct matching ``schemas.RECEIPT_STRUCT``, or null for malformed bytes. It
    may be built-in, like ``from_avro``, or a Python UDF.
    """

    def validate(value: Column, receipt: Column) -> Column:
        reason = (
            F.when(value.isNull(), "null_value")
            .when(receipt.isNull(), "malformed_value")
            .when(receipt["store_id"].isNull(), "missing_store_id")
            .when(receipt["items"].isNull(), "missing_items")
            .when(~is_fully_priced(receipt["items"]), "bad_price")
        )
        return _verdict(reason, F.lit(False), receipt, receipt)

    return Decoder(
        lambda value: bind(parse(value).cast(RECEIPT_STRUCT), partial(validate, value))
    )


def _validate_json(value: Column, repair: bool) -> Column:
    utf8_text = json.decode_utf8(value)
    raw_text = (
        F.coalesce(utf8_text, F.decode(value, "ISO-8859-1")) if repair else utf8_text
    )
    sanitized_text = F.regexp_replace(
        raw_text,
        _NON_FINITE_PRICE_PATTERN,
        f'"total_price_paid": "{_NON_FINITE_SENTINEL}"',
    )
    may_have_non_finite = value.cast("string").contains("NaN") | value.cast(
        "string"
    ).contains("Infinity")

    def validate(text: Column, fields: Column, sale: Column) -> Column:
        sentinel_count = F.array_size(
            F.filter(_extract_prices(fields["items"]), _is_non_finite_sentinel)
        )
        non_finite_outside_items = F.regexp_count(
            raw_text, F.lit(_NON_FINITE_PRICE_PATTERN)
        ) > F.coalesce(sentinel_count, F.lit(0))
        reason = F.coalesce(
            F.when(value.isNull(), "null_value"),
            F.when(
                fields.isNull() | (may_have_non_finite & non_finite_outside_items),
                "malformed_json",
            ),
            F.when(
                sale["store_id"].isNull(), _store_error_reason(fields["store_id"], text)
            ),
            F.when(
                ~is_fully_priced(sale["items"]),
                _item_error_reason(fields["items"], sale["items"]),
            ),
        )
        repaired = (
            utf8_text.isNull() | _has_quoted_numbers(fields) if repair else F.lit(False)
        )
        return _verdict(reason, repaired, sale, fields)

    def parse_and_validate(text: Column) -> Column:
        return bind(
            _parse_variant_fields(text),
            lambda fields: bind(
                _cast_sale_fields(fields, repair), partial(validate, text, fields)
            ),
        )

    return bind(
        F.when(may_have_non_finite, sanitized_text).otherwise(raw_text),
        parse_and_validate,
    )


def _build_json_receipt(verdict: Column) -> Column:
    """Build the typed receipt, setting fields that do not match their declared type to null."""

    def cast_item(item: Column, price: Column) -> Column:
        integer_fields = json.as_integer(item["item_id"]), json.as_integer(
            item["quantity"], "int"
        )
        return F.when(item.isNotNull(), F.struct(*integer_fields, price))

    fields = verdict["parsed"]
    return F.struct(
        verdict["store_id"],
        json.as_integer(fields["customer_id"]),
        json.as_integer(fields["receipt_id"]),
        F.zip_with(
            fields["items"].try_cast(_VARIANT_ITEMS_SCHEMA),
            verdict["prices"],
            cast_item,
        ),
    ).cast(RECEIPT_STRUCT)


# Standard UTF-8 JSON with no type coercion. The default for every job.
strict_json = Decoder(
    partial(_validate_json, repair=False), _build_json_receipt, reads_json=True
)
# Also recovers Latin-1 bytes, and store ids or prices that were sent as strings.
lenient_json = Decoder(
    partial(_validate_json, repair=True), _build_json_receipt, reads_json=True
)


def _verdict(reason: Column, repaired: Column, sale: Column, parsed: Column) -> Column:
    return F.struct(
        reason.alias("reason"),
        repaired.alias("repaired"),
        sale["store_id"].alias("store_id"),
        sale["items"]["total_price_paid"].alias("prices"),
        parsed.alias("parsed"),
    )


def _parse_variant_fields(text: Column) -> Column:
    """Parse the four receipt fields as variants, or return null if not a valid JSON object."""
    deep_parsed = bind(
        json.parse_deep_object(
            text, f"{_VARIANT_HEADER_SCHEMA}, items {_VARIANT_ITEMS_SCHEMA}"
        ),
        lambda fields: fields.withField("items", F.to_variant_object(fields["items"])),
    )
    return F.coalesce(
        json.parse(text).try_cast(f"struct<{_VARIANT_HEADER_SCHEMA}, items variant>"),
        deep_parsed,
    )


def _cast_sale_fields(fields: Column, repair: bool) -> Column:
    """Cast only the fields needed for validation: the store id and item prices."""

    def coalesce_quoted(
        number: Column, value: Column, pattern: str, number_type: str
    ) -> Column:
        if not repair:
            return number
        quoted = F.regexp_extract(json.as_string(value), pattern, 0)
        return F.coalesce(number, quoted.try_cast(number_type))

    def cast_item_price(item: Column) -> Column:
        raw_price = item["total_price_paid"]
        number = F.coalesce(
            json.as_number(raw_price), F.when(_is_non_finite_sentinel(raw_price), inf)
        )
        price = coalesce_quoted(number, raw_price, _QUOTED_PRICE_PATTERN, "double")
        return F.when(item.isNotNull(), F.struct(price.alias("total_price_paid")))

    raw_store_id = fields["store_id"]
    return F.struct(
        coalesce_quoted(
            json.as_integer(raw_store_id),
            raw_store_id,
            _QUOTED_STORE_ID_PATTERN,
            "bigint",
        ).alias("store_id"),
        F.transform(
            fields["items"].try_cast(_VARIANT_PRICES_SCHEMA), cast_item_price
        ).alias("items"),
    )


def _is_non_finite_sentinel(price: Column) -> Column:
    return json.as_string(price) == _NON_FINITE_SENTINEL


def _store_error_reason(raw_store_id: Column, text: Column) -> Column:
    # Beyond 64 bits, only the literal text distinguishes an integer from other numbers.
    literal = json.extract_number_literal("store_id", text)
    is_integer = json.as_number(raw_store_id).isNotNull() & literal.rlike(
        r"\A-?[0-9]+\z"
    )
    return (
        F.when(json.is_missing(raw_store_id), "missing_store_id")
        .when(is_integer, "store_id_out_of_range")
        .otherwise("bad_store_id")
    )


def _item_error_reason(raw_items: Column, typed_items: Column) -> Column:
    return (
        F.when(json.is_missing(raw_items), "missing_items")
        .when(typed_items.isNull() | F.exists(typed_items, F.isnull), "bad_items")
        .when(
            F.exists(_extract_prices(raw_items), json.is_missing),
            "missing_total_price_paid",
        )
        .when(F.exists(typed_items["total_price_paid"], F.isnull), "bad_price")
        .otherwise("non_finite_price")
    )


def _has_quoted_numbers(fields: Column) -> Column:
    numbers = F.concat(F.array(fields["store_id"]), _extract_prices(fields["items"]))
    return F.exists(numbers, lambda number: json.as_string(number).isNotNull())


def _extract_prices(items: Column) -> Column:
    return items.try_cast(_VARIANT_PRICES_SCHEMA)["total_price_paid"]
