"""Test plans on small synthetic datasets against hand-calculated results.

The rows cover the boundary, tie-breaking and null-handling behavior documented for each plan.
"""

from datetime import date, timedelta

import pytest

from receiptflow.plans.catalog import discover_plans
from receiptflow.schemas import SALES_TOPIC as SALES
from receiptflow.schemas import WEB_TOPIC as WEB
from tests.compare import assert_same_rows
from tests.made_up import (
    DAY,
    HOUR,
    NOON,
    MICROSECOND,
    message,
    receipt,
    make_log_record,
    write_tables,
)

TODAY, TOMORROW = NOON.date(), NOON.date() + DAY
MIDNIGHT = NOON + 12 * HOUR
HALF_MINUTE = timedelta(seconds=30)
WEEK = 7 * DAY
FIRST = MIDNIGHT - MICROSECOND
SECOND = MIDNIGHT
THIRD = MIDNIGHT + HOUR
MESSAGE_SIZE = len(message(1, 1.0))

KAFKA_RECORDS = [
    make_log_record(62, message(1, 1.0)),
    *[make_log_record(63, message(1, 2.0), MIDNIGHT)] * 2,
    make_log_record(64, message(2, 4.0), MIDNIGHT - MICROSECOND),
    make_log_record(66, None, MIDNIGHT),
    make_log_record(70, message(3), MIDNIGHT + HOUR),
    make_log_record(5, message(1, 1.0), topic=WEB),
]
OFFSETS = [(SALES, 0, 66), (WEB, 0, None), (WEB, 1, 9)]
OFFSET_RANGES = [
    (FIRST, SALES, 0, 62, 64),
    (SECOND, SALES, 0, 63, 64),
    (THIRD, SALES, 0, 65, 70),
    (FIRST, WEB, 0, 5, 6),
    (THIRD, WEB, 0, 6, 6),
]
TOTALS = [
    (1, TODAY, 1.004),
    (3, TODAY, 0.0),
    (1, TOMORROW, None),
    (1, TODAY - DAY, 9.0),
]

EXPECTED_ROWS_BY_QUERY = {
    "consumer_lag": [
        (SALES, 0, 66, 71, 5, 2, MIDNIGHT),
        (WEB, 0, None, 6, None, 1, NOON),
        (WEB, 1, 9, None, None, 0, None),
    ],
    "offset_gaps": [(SALES, 0, 65, 66, 1), (SALES, 0, 67, 70, 3)],
    "rewind_offsets_by_date": [
        (TODAY, SALES, 0, 62, 5),
        (TOMORROW, SALES, 0, 63, 4),
        (TODAY, WEB, 0, 5, 1),
        (TOMORROW, WEB, 0, 6, 0),
    ],
    "offset_range_slice": [
        (FIRST, SALES, 0, 62, MESSAGE_SIZE),
        (FIRST, SALES, 0, 63, MESSAGE_SIZE),
        (SECOND, SALES, 0, 63, MESSAGE_SIZE),
        (THIRD, SALES, 0, 66, None),
        (FIRST, WEB, 0, 5, MESSAGE_SIZE),
    ],
    "batch_upsert_counts": [(FIRST, 2, 2, 1), (SECOND, 1, 1, 1), (THIRD, 2, 0, 0)],
    "delivery_audit": [(1, 3, 0, 0.0, 1, 2.0), (2, 1, 1, 4.0, 0, 0.0)],
    "range_continuity_audit": [
        (SALES, 0, SECOND, 64, 63, "replay", 1),
        (SALES, 0, THIRD, 64, 65, "skip", 1),
    ],
    "daily_totals_by_batch_time": [(1, TODAY, 4.0)],
    "reconcile_stored_totals": [
        (2, TODAY, None, 4.0, "missing"),
        (3, TODAY, 0.0, None, "extra"),
        (1, TOMORROW, None, 2.0, "differs"),
    ],
    "resent_receipts": [(SALES, 0, 62, 1, 2, 1.0)],
    "strict_stop_positions": [(SALES, 0, 66, 3, 7.0, 2), (WEB, 0, None, 1, 1.0, 0)],
    "running_totals_history": [
        (TODAY, 1, 1.0, True),
        (TODAY, 2, 4.0, True),
        (TOMORROW, 1, 5.0, True),
        (TOMORROW, 2, 4.0, False),
    ],
    "running_totals_updates": [
        (NOON, 1, None, 1.0),
        (MIDNIGHT - HALF_MINUTE, 2, None, 4.0),
        (MIDNIGHT, 1, 1.0, 5.0),
    ],
    "reprocess_from_date": [
        (1, TODAY - DAY, 9.0),
        (1, TODAY, 2.004),
        (3, TODAY, 0.0),
        (1, TOMORROW, 2.0),
        (3, TOMORROW, 0.0),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_plans()[name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_QUERY)
def test_plan_returns_expected_rows_for_small_log(run, name):
    result = run(
        name,
        receipt_log=KAFKA_RECORDS,
        stored_offsets=OFFSETS,
        batch_ranges=OFFSET_RANGES,
        store_day_totals=TOTALS,
    )
    assert_same_rows(result, EXPECTED_ROWS_BY_QUERY[name])


@pytest.mark.parametrize("filtered_partitions", [0, 256])
def test_stored_offset_is_inclusive_lower_bound(run, monkeypatch, filtered_partitions):
    monkeypatch.setattr(
        "receiptflow.operators.offsets.FILTERED_PARTITIONS", filtered_partitions
    )
    result = run(
        "uncommitted_messages", receipt_log=KAFKA_RECORDS, stored_offsets=OFFSETS
    )
    assert_same_rows(
        result.select("topic", "msg_offset"), [(SALES, 66), (SALES, 70), (WEB, 5)]
    )


def test_rollup_excludes_null_totals_and_includes_negative_totals(run):
    totals = [
        (1, TODAY - DAY, 1.0),
        (1, TODAY, -2.0),
        (2, TODAY, 0.0),
        (3, TODAY, None),
    ]
    september = date(2024, 9, 1)
    assert_same_rows(
        run("store_totals_rollup", store_day_totals=totals),
        [
            ("store_month", 1, september, 1, 1.0),
            ("store_month", 1, TODAY, 1, -2.0),
            ("store_month", 2, TODAY, 1, 0.0),
            ("store", 1, None, 2, -1.0),
            ("store", 2, None, 1, 0.0),
            ("month", None, september, 1, 1.0),
            ("month", None, TODAY, 2, -2.0),
            ("all", None, None, 3, -1.0),
        ],
    )


def test_top_stores_break_ties_by_id_and_shares_include_stores_outside_top_ten(run):
    totals = [(store, TODAY, 1.0) for store in range(10)] + [
        (10, TODAY, 10.0),
        (11, TODAY, -5.0),
    ]
    result = run("top_stores_daily", store_day_totals=[*totals, (1, TOMORROW, 0.0)])
    tied_rows = [(TODAY, store + 2, store, 1.0, 0.05) for store in range(9)]
    assert_same_rows(result, [(TODAY, 1, 10, 10.0, 0.5), *tied_rows])


def test_trend_computes_seven_calendar_day_and_month_to_date_sums(run):
    totals = [(1, TODAY - WEEK, 1.0), (1, TODAY - 6 * DAY, 2.0), (1, TODAY, None)]
    expected_metrics = [(1.0, 1.0, None), (3.0, 3.0, None), (2.0, 0.0, 1.0)]
    result = run("store_sales_trend", store_day_totals=totals)
    assert_same_rows(
        result, [(*row, *metrics) for row, metrics in zip(totals, expected_metrics)]
    )


def test_anomaly_requires_over_six_median_absolute_deviations_and_eight_samples(run):
    weekday_totals = [4.0, 9.0, 9.0, 10.0, 10.0, 11.0, 11.0, 16.5]
    totals = [(1, TODAY + n * WEEK, total) for n, total in enumerate(weekday_totals)]
    totals += [
        (2, TODAY + n * WEEK, total)
        for n, total in enumerate([None, *weekday_totals[1:]])
    ]
    result = run("store_day_anomalies", store_day_totals=totals)
    assert_same_rows(result, [(1, TODAY + 7 * WEEK, 16.5, 10.0, 1.0, "high")])


def test_growth_is_split_by_comparable_new_and_closed_stores(run):
    base = TODAY - 4 * WEEK
    totals = [
        (1, base, 10.0),
        (1, TODAY, 15.0),
        (2, base, None),
        (2, TODAY, 3.0),
        (3, base, 7.0),
    ]
    totals += [(1, base + DAY, 0.005), (1, TOMORROW, 2.0)]
    totals += [(1, base + 2 * DAY, 1.0), (1, TODAY + 2 * DAY, 1.0)]
    assert_same_rows(
        run("same_store_growth", store_day_totals=totals),
        [
            (TODAY, 1, 15.0, 10.0, 1.5, 3.0, 7.0),
            (TOMORROW, 1, 2.0, 0.005, None, 0.0, 0.0),
        ],
    )


def test_cohort_weeks_start_on_monday_and_inactive_weeks_are_omitted(run):
    monday = MIDNIGHT - 2 * DAY
    rows = [
        receipt(1, 7, [(1, 1, 1.0)], monday),
        *[receipt(2, 8, [(1, 1, 2.0)], monday + WEEK - MICROSECOND)] * 2,
        receipt(2, 7, [], monday + 2 * WEEK),
        receipt(1, 7, None, monday - MICROSECOND),
        receipt(1, None, [(1, 1, 4.0)], monday),
    ]
    assert_same_rows(
        run("customer_retention_cohorts", receipts=rows),
        [(monday.date(), 0, 2, 2, 1.0, 5.0), (monday.date(), 2, 2, 1, 0.5, 0.0)],
    )
