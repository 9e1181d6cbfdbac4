"""Test that a small batch with a very late row touches only the affected date partitions and rows."""

import random

from receiptflow.streaming.refunds import RefundMatches
from receiptflow.streaming.silences import StoreSilences
from receiptflow.streaming.upserts import IdempotentUpserts
from receiptflow.streaming.visits import CustomerVisits
from tests.compare import (
    assert_same_rows,
    with_read_counter,
    count_last_commit_rows,
    unreadable_except,
)
from tests.made_up import DAY, HOUR, NOON, make_df, message, receipt, make_log_record

HISTORY_TIMESTAMPS = [NOON + day_offset * DAY for day_offset in range(40)]
FIRST = HISTORY_TIMESTAMPS[0]
LAST = HISTORY_TIMESTAMPS[-1]


def add_receipts(job, *payments):
    rows = [receipt(1, 2, [(3, 1, amount)], ts) for amount, ts in payments]
    job.add(make_df(job.spark, "receipts", rows))


def add_messages(job, events):
    job.add(
        make_df(
            job.spark,
            "receipt_log",
            [make_log_record(0, message(store), ts) for store, ts in events],
        )
    )


def test_visits_update_incrementally(spark, tmp_path):
    job = CustomerVisits(spark, tmp_path)
    midnight = FIRST + 12 * HOUR
    add_receipts(job, *((1.0, ts) for ts in [*HISTORY_TIMESTAMPS, midnight]))

    with unreadable_except(tmp_path / "visits", [FIRST.date(), LAST.date()]):
        add_receipts(job, (2.0, LAST + HOUR / 2), (4.0, midnight - HOUR / 2))

    assert count_last_commit_rows(job) == {"visits": 3}
    assert job.visits().count() == 41
    assert_same_rows(
        job.visits().filter("receipt_count > 1"),
        [
            (1, 2, midnight - HOUR / 2, midnight, 2, 5.0),
            (1, 2, LAST, LAST + HOUR / 2, 2, 3.0),
        ],
    )


def test_refund_matches_update_incrementally(spark, tmp_path):
    job = RefundMatches(spark, tmp_path, max_age=2 * DAY)
    add_receipts(
        job,
        *((1.0, ts) for ts in HISTORY_TIMESTAMPS),
        *((-1.0, ts - HOUR) for ts in HISTORY_TIMESTAMPS)
    )

    with (
        unreadable_except(
            tmp_path / "purchases", [ts.date() for ts in HISTORY_TIMESTAMPS[-3:]]
        ),
        unreadable_except(
            tmp_path / "refunds", [ts.date() for ts in HISTORY_TIMESTAMPS[:3]]
        ),
    ):
        add_receipts(job, (-2.0, LAST + HOUR), (1.0, FIRST - 2 * HOUR))

    assert count_last_commit_rows(job) == {"purchases": 1, "refunds": 1, "matches": 3}
    expected = [(FIRST - HOUR, FIRST - 2 * HOUR), (LAST + HOUR, LAST)]
    expected += [(ts - HOUR, ts - DAY) for ts in HISTORY_TIMESTAMPS[1:]]
    assert_same_rows(job.refunds().select("refunded_at", "purchased_at"), expected)


def test_refund_timeline_is_computed_once(spark, tmp_path):
    class CountingMatches(RefundMatches):
        def changes(self, batch):
            batch, self.lines_read = with_read_counter(batch)
            return super().changes(batch)

    job = CountingMatches(spark, tmp_path)
    add_receipts(job, (1.0, FIRST), (-1.0, FIRST + 2 * HOUR))
    # One scan each for the dates, the two tables, the refunded keys and the timeline.
    assert job.lines_read.value <= 5 * 2

    add_receipts(job, (1.0, FIRST + HOUR), (-1.0, FIRST + HOUR))
    # Filtering the stored refunds and purchases takes three more scans.
    assert job.lines_read.value <= 8 * 2
    expected = [(FIRST + HOUR, FIRST), (FIRST + 2 * HOUR, FIRST + HOUR)]
    assert_same_rows(job.refunds().select("refunded_at", "purchased_at"), expected)


def test_upserts_apply_incrementally(spark, tmp_path):
    job = IdempotentUpserts(spark, tmp_path)
    deltas = [
        (txn_id, 1, ts.date(), 1.0) for txn_id, ts in enumerate(HISTORY_TIMESTAMPS)
    ]
    job.add(make_df(spark, "total_deltas", deltas))

    with (
        unreadable_except(tmp_path / "applied", [FIRST.date(), LAST.date()]),
        unreadable_except(tmp_path / "totals", []),
    ):
        job.add(make_df(spark, "total_deltas", [deltas[0], (99, 1, LAST.date(), 2.0)]))

    assert count_last_commit_rows(job) == {"totals": 1, "applied": 1}
    assert_same_rows(
        job.totals(),
        [(1, ts.date(), 3.0 if ts == LAST else 1.0) for ts in HISTORY_TIMESTAMPS],
    )


def test_inactivity_alerts_update_incrementally(spark, tmp_path):
    job = StoreSilences(spark, tmp_path)
    late_ts = FIRST + DAY
    add_messages(
        job, [(store, ts) for store in (1, 2) for ts in HISTORY_TIMESTAMPS[::3]]
    )

    with (
        unreadable_except(tmp_path / "pauses", [late_ts.date(), LAST.date()]),
        unreadable_except(tmp_path / "alerts", []),
    ):
        add_messages(job, [(1, LAST + HOUR), (1, late_ts)])

    assert count_last_commit_rows(job) == {"extents": 1, "pauses": 7, "alerts": 2}
    expected = [
        (store, ts, ts + 3 * DAY)
        for store in (1, 2)
        for ts in HISTORY_TIMESTAMPS[:-1:3]
    ]
    assert_same_rows(job.alerts(), [(1, late_ts, FIRST + 3 * DAY), *expected[1:]])


def test_inactivity_alerts_are_correct_after_each_out_of_order_batch(spark, tmp_path):
    job = StoreSilences(spark, tmp_path)
    rng = random.Random(8)
    events = set()
    for _ in range(4):
        batch = [
            (rng.randrange(12), NOON + rng.randrange(40) * 6 * HOUR) for _ in range(25)
        ]
        add_messages(job, batch)
        events.update(batch)

        max_ts, expected = max(ts for _, ts in events), []
        for store, ts in events:
            later_timestamps = (
                other_ts
                for other_store, other_ts in events
                if other_store == store and other_ts > ts
            )
            resumed_at = min(later_timestamps, default=None)
            if (resumed_at or max_ts) - ts > DAY:
                expected.append((store, ts, resumed_at))
        assert_same_rows(job.alerts(), expected)
