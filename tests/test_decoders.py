"""Tests for the decoders, using hand-picked cases and Python's JSON parser as a reference.

All messages are synthetic, and many are intentionally corrupted.
"""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from receiptflow.functions.decoders import (
    make_column_decoder,
    lenient_json,
    strict_json,
)
from receiptflow.operators.audits import profile_fields
from receiptflow.operators.messages import decode_messages, fail_on_invalid
from receiptflow.schemas import RECEIPT_STRUCT
from receiptflow.sources.files import explode_json_files
from tests.compare import assert_same_rows
from tests.made_up import make_df, make_log_record

ITEM_JSON = '{"item_id": 1, "quantity": 2, "total_price_paid": 3.5}'


def message_with_store(store_id):
    return f'{{"store_id": {store_id}, "items": [{ITEM_JSON}]}}'


def message_with_price(price):
    return f'{{"store_id": 1, "items": [{ITEM_JSON}, {{"total_price_paid": {price}}}]}}'


def message_with_field(field):
    return f'{{"store_id": 1, "items": [{ITEM_JSON}], {field}}}'


VALID_MESSAGE = f'{{"store_id": 7, "customer_id": 12, "receipt_id": 9, "items": [{ITEM_JSON}, {ITEM_JSON}]}}'

DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100

REJECTION_REASON_CASES = [
    (VALID_MESSAGE, None),
    (VALID_MESSAGE.replace(" ", ""), None),
    (VALID_MESSAGE.replace("12", "null"), None),
    (message_with_store(7), None),
    (message_with_store(-(2**63)), None),
    (f" \r\n\t{message_with_store(7)}\n", None),
    ('{"store_id": 1, "items": []}', None),
    ('{"store\\u005fid": 1, "items": []}', None),
    ('{"store_id": "x", "store_id": 1, "items": []}', None),
    (message_with_price(-4), None),
    (message_with_price("1e2"), None),
    (message_with_price(10**40), None),
    (message_with_price(f"0.{10**1200}"), None),
    (message_with_field('"customer_id": "C9"'), None),
    (message_with_field('"customer_id": {"a": 1, "a": 2}'), None),
    (message_with_field('"receipt_id": 1.5, "note": "NaN \\"NaN\'"'), None),
    (message_with_field('"receipt_id": "", "weight": 1e999'), None),
    (message_with_field('"_fault": "x", "_enclosed": 3'), None),
    (None, "null_value"),
    ('{"total_price_paid": NaN, "items": []}', "malformed_json"),
    (message_with_price('NaN, "old": {"total_price_paid": NaN}'), "malformed_json"),
    ('{"items": [{"total_price_paid": NaN}]}', "missing_store_id"),
    (message_with_field(f'"note": {DEEPLY_NESTED_JSON}') + "}", "malformed_json"),
    (message_with_field(f'"note": {DEEPLY_NESTED_JSON}') + ", {}", "malformed_json"),
    (message_with_field(f'"note": {DEEPLY_NESTED_JSON[:-1]}'), "malformed_json"),
    (
        message_with_field(f'"note": {DEEPLY_NESTED_JSON.replace("[]", "[NaN]")}'),
        "malformed_json",
    ),
    (message_with_field(f'"{"n" * 60_000}\t": 1'), "malformed_json"),
    ("", "malformed_json"),
    ("null", "malformed_json"),
    ("7", "malformed_json"),
    (json.dumps(message_with_store(7)), "malformed_json"),
    (f"[{message_with_store(7)}]", "malformed_json"),
    (message_with_store(7)[:-1], "malformed_json"),
    (message_with_store(7) + " x", "malformed_json"),
    (message_with_store(7) + "]}", "malformed_json"),
    (message_with_store(7) + ",null", "malformed_json"),
    (message_with_store(7) + ',"end"]', "malformed_json"),
    (message_with_store(7) * 2, "malformed_json"),
    (message_with_store(7).replace('"', "'"), "malformed_json"),
    ("\ufeff" + message_with_store(7), "malformed_json"),
    (message_with_store("07"), "malformed_json"),
    (message_with_store("NaN"), "malformed_json"),
    (message_with_price("+Infinity"), "malformed_json"),
    (message_with_price("-NaN"), "malformed_json"),
    (message_with_field('"note": NaN'), "malformed_json"),
    (message_with_field('"till": {"total_price_paid": NaN}'), "malformed_json"),
    (message_with_field("NaN: 1"), "malformed_json"),
    (message_with_field('"note": "a\tb"'), "malformed_json"),
    (message_with_field('"note": [1,]'), "malformed_json"),
    (message_with_field('"note": 1 /* c */'), "malformed_json"),
    (message_with_field('"note": "tén"').encode("latin-1"), "malformed_json"),
    (
        message_with_field('"note": "\ud800"').encode(errors="surrogatepass"),
        "malformed_json",
    ),
    ("{}", "missing_store_id"),
    ('{"Store_ID": 1, "items": []}', "missing_store_id"),
    (message_with_store("null"), "missing_store_id"),
    (message_with_field('"store_id": null'), "missing_store_id"),
    (message_with_store('"7"'), "bad_store_id"),
    (message_with_store("7.0"), "bad_store_id"),
    (message_with_store("7e0"), "bad_store_id"),
    (message_with_store("true"), "bad_store_id"),
    (message_with_store("[7]"), "bad_store_id"),
    (message_with_field('"store_id": "x"'), "bad_store_id"),
    (message_with_store(2**63), "store_id_out_of_range"),
    (message_with_store(10**2000), "store_id_out_of_range"),
    ('{"store_id": 1}', "missing_items"),
    ('{"store_id": 1, "items": null}', "missing_items"),
    (f'{{"store_id": 1, "items": {ITEM_JSON}}}', "bad_items"),
    ('{"store_id": 1, "items": "[]"}', "bad_items"),
    ('{"store_id": 1, "items": [null]}', "bad_items"),
    ('{"store_id": 1, "items": [{}, 4]}', "bad_items"),
    (f'{{"store_id": 1, "items": [[{ITEM_JSON}]]}}', "bad_items"),
    (f'{{"store_id": 1, "items": [{json.dumps(ITEM_JSON)}]}}', "bad_items"),
    (
        '{"store_id": 1, "items": [{"total_price_paid": "x"}, {}]}',
        "missing_total_price_paid",
    ),
    (message_with_price("null"), "missing_total_price_paid"),
    (message_with_price('"8.46"'), "bad_price"),
    (message_with_price('"NaN"'), "bad_price"),
    (message_with_price('"Infinity"'), "bad_price"),
    (message_with_price("false"), "bad_price"),
    (message_with_price("NaN"), "non_finite_price"),
    (message_with_price("-Infinity"), "non_finite_price"),
    (message_with_price("1e999"), "non_finite_price"),
]


def decode(spark, values, decoder=strict_json, strict=False, **options):
    rows = [
        ("t", 0, offset, value.encode() if isinstance(value, str) else value)
        for offset, value in enumerate(values)
    ]
    log_df = spark.createDataFrame(
        rows, "topic string, partition_id bigint, msg_offset bigint, msg_value binary"
    )
    decoded_df = decode_messages(log_df, decoder, **options)
    rows = (fail_on_invalid(decoded_df) if strict else decoded_df).collect()
    return sorted(rows, key=lambda row: row.msg_offset)


def test_assigns_expected_rejection_reasons(spark):
    values = [value for value, _ in REJECTION_REASON_CASES]
    assert (
        list(zip(values, (row.reason for row in decode(spark, values))))
        == REJECTION_REASON_CASES
    )


def test_mistyped_optional_fields_become_null_without_affecting_other_fields(spark):
    (row,) = decode(
        spark,
        [
            '{"customer_id": "C1", "receipt_id": 5, "store_id": 2, "items": ['
            '{"item_id": 1.0, "quantity": 3000000000, "total_price_paid": 2},'
            '{"item_id": 4, "quantity": -1, "total_price_paid": 0.1}]}'
        ],
    )
    assert (row.store_id, row.customer_id, row.receipt_id) == (2, None, 5)
    assert [tuple(item) for item in row["items"]] == [(None, None, 2.0), (4, -1, 0.1)]
    assert (row.item_count, row.amount) == (2, 2.1)


def test_large_receipt_is_fully_decoded_regardless_of_formatting(spark):
    large_message = VALID_MESSAGE.replace(ITEM_JSON, ", ".join([ITEM_JSON] * 20_000))
    rows = decode(
        spark, [large_message, json.dumps(json.loads(large_message), indent=1)]
    )
    assert [(row.item_count, row.amount) for row in rows] == [(40_000, 140_000.0)] * 2
    assert rows[0]["items"] == rows[1]["items"]


def test_accepts_long_numbers_long_keys_and_deeply_nested_unknown_fields(spark):
    values = [
        VALID_MESSAGE.replace("3.5", "3.5" + "0" * 1200),
        VALID_MESSAGE.replace('"items"', f'"note": {DEEPLY_NESTED_JSON}, "items"'),
        VALID_MESSAGE.replace(
            '"quantity"', f'"note": {DEEPLY_NESTED_JSON}, "quantity"'
        ),
        VALID_MESSAGE.replace('"items"', f'"{"n" * 60_000}": 1, "items"'),
        VALID_MESSAGE.replace(
            '"items"', f'"{"n" * 60_000}": {DEEPLY_NESTED_JSON}, "items"'
        ),
    ]
    baseline, *rows = (row.asDict() for row in decode(spark, [VALID_MESSAGE, *values]))
    for row in rows:
        assert {**row, "msg_offset": 0, "msg_value": baseline["msg_value"]} == baseline


def test_deeply_nested_message_is_type_checked_but_deeply_nested_file_is_rejected(
    spark,
):
    nested_message = message_with_store(f'7.0, "note": {DEEPLY_NESTED_JSON}')
    assert decode(spark, [nested_message])[0].reason == "bad_store_id"
    (file_row,) = explode_json_files(
        make_df(spark, "receipt_files", [(1, f"[{nested_message}]")])
    ).collect()
    assert (file_row.message, file_row.file_text) == (None, f"[{nested_message}]")


def test_int_store_id_range_is_validated_before_items(spark):
    values = [
        message_with_store(2**31 - 1),
        message_with_store(-(2**31)),
        message_with_store(2**31),
        f'{{"store_id": {2**31}}}',
        f'{{"store_id": {2**31}, "note": NaN}}',
    ]
    assert [row.reason for row in decode(spark, values, store_id_type="int")] == [
        None,
        None,
        "store_id_out_of_range",
        "store_id_out_of_range",
        "malformed_json",
    ]


def test_strict_mode_error_includes_topic_partition_and_offset(spark):
    assert decode(spark, [message_with_store(1)], strict=True)[0].amount == 3.5
    with pytest.raises(Exception, match="topic t, partition 0, offset 1: bad_store_id"):
        decode(spark, [message_with_store(1), message_with_store("1.5")], strict=True)


def test_lenient_decoder_repairs_only_quoted_store_ids_quoted_prices_and_encoding(
    spark,
):
    cases = [
        (message_with_store(7), (7, 3.5, False)),
        (message_with_store('"007"'), (7, 3.5, True)),
        (message_with_price('"-1.25"'), (1, 2.25, True)),
        (message_with_field('"note": "tén"').encode("latin-1"), (1, 3.5, True)),
        (message_with_store('"-7"'), None),
        (message_with_store('" 7"'), None),
        (message_with_store('"7\\n"'), None),
        (message_with_store(f'"{2**63}"'), None),
        (message_with_price('"1."'), None),
        (message_with_price('"1e2"'), None),
        (message_with_price('"1,25 €"'), None),
        (None, None),
    ]
    rows = decode(spark, [value for value, _ in cases], lenient_json)
    actual = [
        None if row.reason else (row.store_id, row.amount, row.repaired) for row in rows
    ]
    assert actual == [expected for _, expected in cases]


def test_column_decoder_supports_custom_wire_format(spark):
    hex_json = make_column_decoder(
        lambda value: F.from_json(F.unhex(value).cast("string"), RECEIPT_STRUCT)
    )
    values = [
        message_with_store(4).encode().hex(),
        message_with_price("null").encode().hex(),
        "zz",
        None,
    ]
    assert [(row.reason, row.amount) for row in decode(spark, values, hex_json)] == [
        (None, 3.5),
        ("bad_price", None),
        ("malformed_value", None),
        ("null_value", None),
    ]


def test_column_decoder_supports_python_udf(spark):
    @F.udf(RECEIPT_STRUCT, useArrow=True)
    def parse_csv_line(value):
        store_id, *prices = bytes(value).split(b",")
        return (
            int(store_id),
            None,
            None,
            [(None, None, float(price)) for price in prices],
        )

    rows = decode(spark, ["4,1.5,2", "5,nan"], make_column_decoder(parse_csv_line))
    assert [(row.store_id, row.reason, row.amount) for row in rows] == [
        (4, None, 3.5),
        (5, "bad_price", None),
    ]


def test_field_profile_uses_last_duplicate_key_and_skips_malformed_json(spark):
    values = ['{"a": 1, "a": "x", "items": [{"é": [], "é": null}, {"é": null}, 3]}']
    values += [message_with_price("NaN"), VALID_MESSAGE + "}", f"[{VALID_MESSAGE}]"]
    log_df = make_df(
        spark,
        "receipt_log",
        [make_log_record(*offset_and_value) for offset_and_value in enumerate(values)],
    )
    assert_same_rows(
        profile_fields(log_df).drop("topic"),
        [
            ("receipt", "a", "string", 1, 1),
            ("receipt", "items", "array", 1, 1),
            ("item", "é", "null", 2, 1),
        ],
    )


def test_file_elements_decode_the_same_as_topic_messages(spark):
    cases = [
        (value, reason)
        for value, reason in REJECTION_REASON_CASES
        if reason in (None, "bad_store_id")
    ]
    files_df = make_df(
        spark, "receipt_files", [(1, f"[{', '.join(value for value, _ in cases)}]")]
    )
    elements = explode_json_files(files_df).orderBy("element_no").collect()
    file_rows = decode(spark, [element.message for element in elements])
    topic_rows = decode(spark, [value for value, _ in cases])
    assert [row.reason for row in file_rows] == [reason for _, reason in cases]
    assert [row.amount for row in file_rows] == [row.amount for row in topic_rows]


def reference_decode_sale(value):
    """Return (store_id, amount) using Python's JSON parser, or None if the message is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        receipt = json.loads(value.decode(), parse_constant=reject_constant)
        prices = [item["total_price_paid"] for item in receipt["items"]]
        store_id = receipt["store_id"]
    except (ValueError, KeyError, TypeError):
        return None
    is_valid = (
        type(store_id) is int
        and -(2**63) <= store_id < 2**63
        and type(receipt["items"]) is list
        and all(
            type(price) in (int, float) and math.isfinite(price) for price in prices
        )
    )
    return (store_id, pytest.approx(sum(prices))) if is_valid else None


def test_decoder_matches_python_reference_on_fuzzed_messages(spark):
    rng = random.Random(5)
    fuzz_tokens = [
        *(bytes([c]) for c in b"{}[]\",:\\'.-+e0 9\n\xe9"),
        b"NaN",
        b"null",
        b"1e999",
        b"",
    ]
    valid_messages = [
        value.encode() for value, reason in REJECTION_REASON_CASES if reason is None
    ]
    values = []
    for _ in range(20_000):
        value = rng.choice(valid_messages)
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(value))
            value = (
                value[:index]
                + rng.choice(fuzz_tokens)
                + value[index + rng.choice((0, 0, 1, 3)) :]
            )
        values.append(value)
    rows = decode(spark, values)
    assert 1_000 < sum(row.reason is None for row in rows) < 19_000
    for value, row in zip(values, rows):
        assert (
            None if row.reason else (row.store_id, row.amount)
        ) == reference_decode_sale(value), value
