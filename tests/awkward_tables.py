"""Small synthetic tables covering skewed keys, duplicate rows and boundary values."""

import json
import math
import random
from datetime import timedelta

from receiptflow.schemas import SALES_TOPIC, WEB_TOPIC
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    THREE_SALES,
    MICROSECOND,
    message,
    receipt,
    make_log_record,
    write_tables,
)

# Intentionally malformed payloads.
INVALID_MESSAGES = [
    None,
    "",
    "[]",
    message(3, 1.5)[:-2],
    message(3, 1.5).replace('"', "'"),
    message("3", 1.5),
    message(3.0, 1.5),
    message(None, 1.5),
    message(2**64, 1.5),
    message(3, "1.5"),
    message(3, None),
    message(3, 2.5, math.nan),
    '{"store_id": 3}',
    '{"store_id": 3, "items": [null]}',
    '{"store_id": 3, "items": [], "note": "tén"}'.encode("latin-1"),
]
EDGE_CASE_MESSAGES = [
    message(4),
    message(5, 2.5, -2.5),
    message(-1, 7),
    message(2**31 - 1, 1e-7),
    message(2**31, 1.25),
    json.dumps(
        {"items": [{"total_price_paid": 3, "quantity": "x"}], "store_id": 2}, indent=1
    ),
    '{"store_id": 2, "customer_id": null, "receipt_id": 1, "items": [], "till": {"lane": 1}}',
]
LARGE_OFFSET = 2**40


def write_edge_case_tables(folder):
    rng = random.Random(11)
    return write_tables(
        folder,
        receipt_log=_make_receipt_log(rng),
        receipts=_make_receipts(rng),
        receipt_files=_files(),
        receipt_drafts=_make_drafts(rng),
        item_orders=_make_item_orders(rng),
        store_day_totals=_make_daily_totals(rng),
        stored_offsets=[
            (SALES_TOPIC, 0, 64),
            (SALES_TOPIC, 1, None),
            (SALES_TOPIC, 8, 5),
            (WEB_TOPIC, 0, LARGE_OFFSET),
            (WEB_TOPIC, 1, 0),
            ("retired", 0, 3),
        ],
        batch_ranges=_make_batch_ranges(),
        total_deltas=_make_deltas(rng),
    )


def _make_receipt_log(rng):
    def random_payload():
        valid_message = message(
            rng.choice([1, 1, 2, 3]), rng.randint(-20, 400) / 4, 0.5
        )
        return rng.choice(
            [valid_message] * 5
            + [rng.choice(EDGE_CASE_MESSAGES), rng.choice(INVALID_MESSAGES)]
        )

    def make_timestamp(index):
        return NOON + index * 2 * HOUR + rng.choice([0, 0, 0, 0, -30]) * HOUR

    offsets = [
        *range(60, 128),
        129,
        *range(191, 200),
        *range(LARGE_OFFSET - 20, LARGE_OFFSET + 60),
    ]
    rows = [
        make_log_record(offset, random_payload(), make_timestamp(index))
        for index, offset in enumerate(offsets)
    ]
    for topic, partition in [
        (SALES_TOPIC, 1),
        (WEB_TOPIC, 0),
        (SALES_TOPIC.title(), 0),
    ]:
        rows += [
            make_log_record(
                offset,
                random_payload(),
                make_timestamp(7 * offset),
                topic=topic,
                partition=partition,
            )
            for offset in range(20)
        ]
    midnight = NOON + 12 * HOUR
    boundary_timestamps = [
        (midnight - MICROSECOND, midnight - MICROSECOND - 6 * HOUR),
        (midnight, midnight - MICROSECOND - 6 * HOUR),
        (midnight + DAY, midnight + 9 * DAY),
        (midnight + 2 * DAY + MICROSECOND, NOON.replace(year=2001)),
    ]
    rows += [
        make_log_record(
            offset,
            message(9, 1.5),
            ts,
            topic=WEB_TOPIC,
            partition=1,
            created_at=created_at,
        )
        for offset, (ts, created_at) in enumerate(boundary_timestamps, start=10)
    ]
    rows += (
        rng.sample(rows, 30) + [make_log_record(7, message(1, 8.25), partition=2)] * 120
    )
    rng.shuffle(rows)
    return rows


def _make_batch_ranges():
    offset_ranges = [
        (0, 62),
        (62, 64),
        (64, 64),
        (64, 130),
        (100, 192),
        (199, 195),
        (196, LARGE_OFFSET + 1),
    ]
    offset_ranges += [(LARGE_OFFSET + 5, LARGE_OFFSET + 40)] * 12 + [
        (LARGE_OFFSET + 10, LARGE_OFFSET + 12)
    ]
    rows = [
        (NOON + batch * 5 * HOUR, SALES_TOPIC, 0, *bounds)
        for batch, bounds in enumerate(offset_ranges)
    ]
    return [*rows, (NOON, WEB_TOPIC, 0, 3, 9), (NOON - DAY, "retired", 1, 0, 2**62)]


def _make_receipts(rng):
    def random_receipt():
        first_id = rng.choice([1, 1, 5, 9, 13, 17])
        item_ids = rng.sample(range(first_id, first_id + 4), rng.randint(0, 4)) + [
            rng.randint(1, 40)
        ]
        items = [
            (item_id, 2, item_id * rng.choice([2.0] * 20 + [2.5, 20.0, -2.0]))
            for item_id in item_ids
        ]
        ts = NOON + timedelta(minutes=rng.randrange(0, 60_000, 15))
        customer_id = rng.choice([500, None, *rng.choices(range(30), k=2)])
        created_at = rng.choice([None, ts, ts - 13 * HOUR, ts + DAY])
        return receipt(
            rng.choice([7, 7, 1, 2]), customer_id, items, ts, created_at=created_at
        )

    valid_item = (1, 1, 2.0)
    invalid_items = [None, (1, 1, None), (1, 1, math.nan), (1, 1, -math.inf)]
    edge_case_items = [
        (None, None, 4.0),
        (None, 1, -4.0),
        (2, 0, 0.0),
        (2, -1, 3.0),
        valid_item,
    ]
    rows = [random_receipt() for _ in range(400)]
    rows += [
        receipt(1, 1, [valid_item, item], receipt_id=None)
        for item in invalid_items + edge_case_items
    ]
    rows += [receipt(None, 1, [valid_item]), receipt(1, 1, None), receipt(3, 31, [])]
    rows += [receipt(2, 2, [(item_id, 1, 1.0) for item_id in range(100, 160)])]
    rows += [
        receipt(2, 3, [(item_id, 1, 1.0), (item_id + 1, 1, 1.0)])
        for item_id in range(200, 212)
    ] * 3
    rows += [receipt(4, 40, [(50, 1, 5.0)])]
    rows += [
        receipt(4, 40, [(50, 1, -5.0)], NOON + delay)
        for delay in (
            -MICROSECOND,
            0 * MICROSECOND,
            HOUR / 2,
            HOUR + MICROSECOND,
            720 * HOUR,
            720 * HOUR + MICROSECOND,
        )
    ]
    rows += [
        receipt(7, 500, [valid_item, (2, 1, 2.0), (3, 1, -6.0)], NOON + 9 * DAY)
    ] * 230
    rng.shuffle(rows)
    return rows


def _files():
    indented = json.dumps([json.loads(sale) for sale in THREE_SALES], indent=2)
    invalid_records = [
        message(3.0, 1.5),
        message(3, "1.5"),
        json.dumps(message(3, 1.5)),
        "null",
        "7",
        "[{}]",
    ]
    contents = [
        indented,
        indented.replace("\n", "\r\n"),
        indented[:-3],
        indented + "]",
        "",
        "[]",
    ]
    contents += [THREE_SALES[0], f"[{', '.join(invalid_records + EDGE_CASE_MESSAGES)}]"]
    return list(enumerate(contents))


def _random_integer_text(rng):
    invalid_values = [None, "", "3.0", "1 2", "x", str(2**63), "٣", "1e2"]
    return rng.choice(
        [rng.choice(invalid_values), " 7\n", "+007", "-2", "\t5", *"1234567890" * 2]
    )


def _make_drafts(rng):
    rows = []
    for draft_id in rng.sample(range(400), 200):
        receipt_id = rng.choice([None, "", "0", "00", " 0", _random_integer_text(rng)])
        rows.append(
            (draft_id, _random_integer_text(rng), _random_integer_text(rng), receipt_id)
        )
    return [*rows, (400, "1", "1", None)]


def _make_item_orders(rng):
    def random_price_text():
        invalid_values = [
            None,
            "",
            ".",
            "1,5",
            "$2",
            "NaN",
            "inf",
            "1e999",
            "1d",
            "0x10",
        ]
        return rng.choice(
            [rng.choice(invalid_values), *["1.25", " .5 ", "-3.", "2E-1", "+0"] * 3]
        )

    line_ids = rng.sample(range(1000), 600)
    rows = [
        (
            line_id,
            rng.randrange(400),
            _random_integer_text(rng),
            _random_integer_text(rng),
            random_price_text(),
        )
        for line_id in line_ids[:400]
    ]
    return rows + [
        (line_id, 400, str(line_id), "3", "0.1") for line_id in line_ids[400:]
    ]


def _make_daily_totals(rng):
    def random_total(day):
        baseline = 100.0 + 10 * (day % 7) + day + rng.randint(0, 9)
        return rng.choice([baseline] * 25 + [None, 0.0, -5.0, 3 * baseline])

    start_date = NOON.date() - 70 * DAY
    rows = [
        (store_id, start_date + day * DAY, random_total(day))
        for store_id in range(1, 13)
        for day in range(74)
        if rng.random() < 0.95
    ]
    rows += [(20, start_date + day * DAY, 50.0) for day in range(74)]
    return [*rows, (21, start_date, None), (22, start_date - 40 * DAY, None)]


def _make_deltas(rng):
    amounts = [0.0, -4.5, 2.25, 10.0, math.nan, math.inf]
    rows = [
        (
            txn_id,
            store_id,
            NOON.date() - rng.choice([-9, 0, 70]) * DAY,
            rng.choice(amounts),
        )
        for txn_id in range(20)
        for store_id in (1, 21, 30)
    ]
    rows += rng.sample(rows, 10) + [(99, 1, NOON.date(), 1.5)] * 35
    rng.shuffle(rows)
    return rows
