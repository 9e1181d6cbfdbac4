"""Strict parsing of JSON with an unknown schema, using variants to preserve each value's type.

``from_json`` alone cannot validate a message: it ignores content after the first value, parses
the string ``"NaN"`` as a number, and does not distinguish a mistyped field from a missing one.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.binding import bind
from receiptflow.session import set_conf_defaults

# By default Spark rejects numbers longer than 1,000 digits, although they are valid JSON.
_UNLIMITED_NUMBER_OPTIONS = {"maxNumLen": str(2**31 - 1)}
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_OVERSIZED_NUMBER_PATTERN = (
    rf"(?<=[\s:,\[])(?=[-+.\deE]{{1000}}){_NUMBER_PATTERN}(?=[\s,\]}}])"
)

# Spark also rejects very long field names and nesting deeper than 1,000 levels.
_STRING_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""
_STRING_TRUNCATION_PATTERN = (
    rf'("{_STRING_CHAR_PATTERN}{{0,20000}}+){_STRING_CHAR_PATTERN}*+"'
)
_UNLIMITED_DEPTH_OPTIONS = {
    "maxNestingDepth": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the session disallows them."""
    set_conf_defaults(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire string is valid JSON."""
    # Spark stops after the first value. To detect trailing content, wrap the text in an array
    # followed by its hash: it was fully parsed if and only if that hash is the second element.
    sentinel = F.xxhash64(text)

    def unwrap_if_complete(values: Column) -> Column:
        is_complete = F.try_variant_get(values, "$[1]", "bigint") == sentinel
        return F.when(is_complete, F.try_variant_get(values, "$[0]", "variant"))

    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    fallback = F.try_parse_json(_fit_parser_limits(wrapped))
    return bind(F.coalesce(F.try_parse_json(wrapped), fallback), unwrap_if_complete)


def parse_deep_object(text: Column, fields_ddl: str) -> Column:
    """Parse selected fields of a JSON object whose other fields nest too deeply for ``parse``.

    Return null for any other input, or if a selected field does not match ``fields_ddl``.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.format_string(
        '{"values": [%s, {"seal": %d}]}', _fit_parser_limits(text), sentinel
    )
    schema = f"values array<struct<{fields_ddl}, seal bigint>>, fault string"

    def unwrap_if_complete(parsed: Column) -> Column:
        is_complete = F.get(parsed["values"], 1)["seal"] == sentinel
        return F.when(
            is_complete & parsed["fault"].isNull(),
            parsed["values"][0].dropFields("seal"),
        )

    may_exceed_depth = F.octet_length(text) > 2000
    return F.when(
        may_exceed_depth,
        bind(
            F.from_json(wrapped, schema, _UNLIMITED_DEPTH_OPTIONS), unwrap_if_complete
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: null (also if absent), boolean, number, string, array or object."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return bind(
        F.coalesce(type_name, F.lit("void")),
        lambda type_name: (
            F.when(type_name == "void", "null")
            .when(type_name.isin("boolean", "string", "array", "object"), type_name)
            .otherwise("number")
        ),
    )


def is_missing(value: Column) -> Column:
    """Return whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_integer(value: Column, integer_type: str = "bigint") -> Column:
    """Cast an in-range integer literal. Return null otherwise, even for ``7.0`` and ``"7"``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(integer_type))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double, returning null for other types."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_number_literal(field_name: str, text: Column) -> Column:
    """Extract a numeric field as a string, preserving integer versus floating-point notation."""
    return F.from_json(text, f"{field_name} string", _UNLIMITED_NUMBER_OPTIONS)[
        field_name
    ]


def split_array(text: Column) -> Column:
    """Return each element as JSON text, or null unless all of ``text`` is a valid JSON array."""
    # A variant serializes 7.0 as 7, so copy objects from the input to preserve the distinction.
    return F.zip_with(
        parse(text).try_cast("array<variant>"),
        F.from_json(text, "array<string>", _UNLIMITED_NUMBER_OPTIONS),
        lambda value, raw_json: F.when(
            value.try_cast("struct<>").isNotNull(), raw_json
        ).otherwise(F.to_json(value)),
    )


def _fit_parser_limits(text: Column) -> Column:
    """Truncate strings to 20,000 characters and shorten oversized numbers for a parse retry."""
    truncated = F.regexp_replace(text, _STRING_TRUNCATION_PATTERN, '$1"')
    return bind(truncated, _normalize_oversized_numbers)


def _normalize_oversized_numbers(text: Column) -> Column:
    def replace_literal(acc: Column, literal: Column) -> Column:
        rounded = F.replace(
            literal.cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
        return F.replace(acc, literal, rounded)

    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_OVERSIZED_NUMBER_PATTERN), 0),
        text,
        replace_literal,
    )
