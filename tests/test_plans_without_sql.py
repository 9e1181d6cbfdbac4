"""Test plans with no SQL equivalent using brute-force results, round trips and error bounds."""

import json
import math
import re
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest

from receiptflow.plans import (
    customers,
    live_views,
    publishing,
    receipts,
    running_totals,
    store_reports,
)
from receiptflow.sources.tables import table_path
from receiptflow.sources.topics import TopicFolder
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import DAY, HOUR, receipt, write_tables


def table(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def read_countable_receipts(folder):
    def has_finite_price(item):
        price = item and item["total_price_paid"]
        return price is not None and math.isfinite(price)

    return [
        row
        for row in table(folder, "receipts")
        if None not in (row["store_id"], row["items"])
        and all(map(has_finite_price, row["items"]))
    ]


def value_of(row):
    return sum((item["total_price_paid"] for item in row["items"]), 0.0)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def parse_integer(text):
    if (
        not re.fullmatch(r"\s*[+-]?\d+\s*", text or "", re.ASCII)
        or abs(int(text)) >= 2**63
    ):
        raise ValueError(text)
    return int(text)


def entered_item(line):
    quantity = parse_integer(line["quantity"])
    unit_price = float(line["unit_price"] or "")
    if not math.isfinite(unit_price):
        raise ValueError(unit_price)
    return {
        "item_id": parse_integer(line["item_id"]),
        "quantity": quantity,
        "total_price_paid": unit_price * quantity,
    }


def test_published_drafts_match_row_by_row_conversion(spark, folder, tmp_path):
    lines = group_rows(
        sorted(table(folder, "item_orders"), key=lambda r: r["line_id"]), "draft_id"
    )
    id_sequence = count(100_001)
    expected = {}
    rejected = set()
    for draft in sorted(
        table(folder, "receipt_drafts"), key=lambda row: row["draft_id"]
    ):
        draft_id = draft.pop("draft_id")
        draft_lines = lines.pop(draft_id, [])
        if draft["receipt_id"] in (None, "", "0"):
            draft["receipt_id"] = str(next(id_sequence))
        try:
            header = {name: parse_integer(text) for name, text in draft.items()}
            expected[draft_id] = {
                **header,
                "items": list(map(entered_item, draft_lines)),
            }
        except ValueError:
            rejected.add(draft_id)

    topics = TopicFolder(f"{tmp_path}/topics")
    rows = publishing.publish_receipts(
        spark, folder, topics, "tills", str(tmp_path)
    ).collect()

    assert sorted(row.draft_id for row in rows) == sorted(expected)
    for row in rows:
        payload = expected[row.draft_id]
        assert json.loads(row.message) == payload
        assert row[1:4] == (
            payload["store_id"],
            payload["customer_id"],
            payload["receipt_id"],
        )
        assert row[4:6] == (len(payload["items"]), pytest.approx(value_of(payload)))
    assert_same_rows(
        topics.read(spark).select("topic", "msg_key", "msg_value"),
        [("tills", None, row.message.encode()) for row in rows],
    )
    assert {
        row.draft_id for row in spark.read.parquet(f"{tmp_path}/drafts").collect()
    } == rejected
    assert (
        spark.read.parquet(f"{tmp_path}/lines").count()
        == sum(map(len, lines.values()))
        > 0
    )


def test_receipt_encoding_round_trips(spark, folder, tmp_path):
    def to_canonical_json(row):
        fields = ("store_id", "customer_id", "receipt_id", "items")
        return json.dumps({name: row[name] for name in fields})

    topics = TopicFolder(str(tmp_path))
    rows = publishing.encode_receipts(spark, folder, topics).collect()

    parsed = [json.loads(row.message) for row in rows]
    assert Counter(map(json.dumps, parsed)) == Counter(
        map(to_canonical_json, read_countable_receipts(folder))
    )
    assert [row.store_id for row in rows] == [message["store_id"] for message in parsed]
    published = topics.read(spark)
    assert_same_rows(
        published.select("msg_value"), [(row.message.encode(),) for row in rows]
    )
    assert published.select("partition_id", "msg_offset").distinct().count() == len(
        rows
    )


def test_snapshot_json_includes_all_stores_with_items(spark, folder):
    stores = group_rows(
        (row for row in read_countable_receipts(folder) if row["items"]), "store_id"
    )
    expected = {store_id: sum(map(value_of, rows)) for store_id, rows in stores.items()}

    (row,) = running_totals.store_totals_snapshot_json(spark, folder).collect()

    actual = {
        entry["store_id"]: entry["total_sales_price"]
        for entry in json.loads(row.snapshot)
    }
    assert actual == pytest.approx(expected)
    assert row.snapshot.startswith('[\n  {\n    "store_id": ')
    assert row[1:] == (len(expected), pytest.approx(sum(expected.values())))


def test_no_snapshot_when_no_store_has_items(spark, tmp_path):
    folder = write_tables(tmp_path, receipts=[receipt(1, 1, [])])
    assert running_totals.store_totals_snapshot_json(spark, folder).isEmpty()


def test_flattened_sales_maps_match_source_table(spark, folder):
    rows = store_reports.daily_sales_map(spark, folder).collect()
    flattened = [
        (store_id, row.sale_date, total)
        for row in rows
        for store_id, total in row.sales_by_store.items()
    ]
    stored = [tuple(row.values()) for row in table(folder, "store_day_totals")]
    assert Counter(flattened) == Counter(stored)
    assert all(row.store_count == len(row.sales_by_store) for row in rows)


def test_forecast_matches_numpy_least_squares_fit(spark, folder):
    stored = table(folder, "store_day_totals")
    today = max(row["sale_date"] for row in stored)
    forecast_dates = [today + days_ahead * DAY for days_ahead in range(1, 8)]

    def build_design_matrix(days):
        return np.array(
            [[*np.eye(7)[day.weekday()], (day - today).days] for day in days]
        )

    history = [
        r
        for r in stored
        if r["total_sales_price"] is not None and r["sale_date"] < today
    ]
    expected = []
    for store_id, rows in group_rows(history, "store_id").items():
        features = build_design_matrix(row["sale_date"] for row in rows)
        if features[:, :7].sum(axis=0).min() >= 2:
            coefs = np.linalg.lstsq(
                features, [row["total_sales_price"] for row in rows]
            )[0]
            forecasts = zip(
                forecast_dates, (build_design_matrix(forecast_dates) @ coefs).tolist()
            )
            expected += [(store_id, day, sales, len(rows)) for day, sales in forecasts]

    assert expected
    assert_same_rows(store_reports.store_sales_forecast(spark, folder), expected)


def test_receipt_quantile_rank_error_is_within_half_a_percent(spark, folder):
    receipts_by_store = group_rows(read_countable_receipts(folder), "store_id")
    rows = receipts.approx_receipt_quantiles(spark, folder).collect()
    assert sorted(row.store_id for row in rows) == sorted(receipts_by_store)
    for row in rows:
        values = sorted(map(value_of, receipts_by_store[row.store_id]))
        assert row.receipt_count == len(values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)), len(values))
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_customer_estimates_are_close_to_exact_counts(spark, folder):
    def get_store_month_key(row):
        return row["store_id"], row["received_at"].date().replace(day=1)

    sales = [
        r
        for r in table(folder, "receipts")
        if None not in (r["store_id"], r["customer_id"])
    ]
    sales_by_store_month = group_rows(sales, get_store_month_key)
    rows = customers.approx_store_customers(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(sales_by_store_month)
    for row in rows:
        customer_ids = [sale["customer_id"] for sale in sales_by_store_month[row[:2]]]
        assert row.receipt_count == len(customer_ids)
        assert row.approx_customers == pytest.approx(
            len(set(customer_ids)), rel=0.05, abs=2
        )


def test_heavy_hitter_counts_are_within_error_bounds(spark, folder):
    counts = Counter(
        item["item_id"]
        for row in read_countable_receipts(folder)
        for item in row["items"]
    )
    del counts[None]
    total = counts.total()
    rows = live_views.approx_heavy_items_stream(spark, folder).collect()
    assert {row.item_id for row in rows} >= {
        item for item in counts if counts[item] >= total / 200
    }
    for row in rows:
        assert row.total_lines == total
        assert counts[row.item_id] >= total / 250
        assert 0 <= counts[row.item_id] - row.approx_lines <= total / 1000


def test_segment_inertia_is_no_worse_than_single_feature_quartiles(spark, folder):
    def compute_centroids(labels):
        return np.array(
            [points[labels == segment].mean(axis=0) for segment in range(4)]
        )

    def compute_inertia(labels):
        return ((points - compute_centroids(labels)[labels]) ** 2).sum()

    sales_by_customer = group_rows(read_countable_receipts(folder), "customer_id")
    del sales_by_customer[None]
    rows = customers.customer_segments(spark, folder).collect()
    assert sorted(row.customer_id for row in rows) == sorted(sales_by_customer)
    for row in rows:
        sales = sales_by_customer[row.customer_id]
        means = np.mean(
            [(len(sale["items"]), value_of(sale)) for sale in sales], axis=0
        )
        assert row[1:4] == pytest.approx((len(sales), *means))

    log_features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    nearest = np.linalg.norm(
        points[:, None] - compute_centroids(segments), axis=2
    ).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.9
    for feature in points.T:
        assert compute_inertia(segments) <= compute_inertia(
            feature.argsort().argsort() * 4 // len(rows)
        )


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    rows = [receipt(1, customer_id, [(1, 1, 0.1)]) for customer_id in range(7)]
    segments = customers.customer_segments(spark, write_tables(tmp_path, receipts=rows))
    assert [row["count"] for row in segments.groupBy("segment").count().collect()] == [
        7
    ]


def split_purchases_at_cutoff(folder):
    cutoff = max(row["received_at"] for row in table(folder, "receipts")) - 336 * HOUR
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_countable_receipts(folder):
        for item in row["items"]:
            if item["total_price_paid"] > 0 and None not in (
                item["item_id"],
                row["customer_id"],
            ):
                split = train if row["received_at"] < cutoff else holdout
                split[row["customer_id"]].add(item["item_id"])
    return train, holdout


def test_recommends_up_to_ten_unpurchased_items_per_customer(spark, folder):
    train, _ = split_purchases_at_cutoff(folder)
    catalogue = set().union(*train.values())
    recs = group_rows(
        customers.item_recommendations(spark, folder).collect(), "customer_id"
    )
    assert recs.keys() == train.keys()
    for customer_id, rows in recs.items():
        eligible = catalogue - train[customer_id]
        items = {row.item_id for row in rows}
        assert items <= eligible
        assert len(items) == min(10, len(eligible))
        assert sorted(row.rec_rank for row in rows) == list(range(1, len(items) + 1))


def test_recommendations_outperform_popularity_baseline_on_holdout(
    spark, sample_tables
):
    train, holdout = split_purchases_at_cutoff(sample_tables)
    buyer_counts = Counter(item for items in train.values() for item in items)
    bestsellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout[customer_id].intersection(
                [i for i in bestsellers if i not in items][:10]
            )
        )
        for customer_id, items in train.items()
    )
    recs = collect_rows(customers.item_recommendations(spark, sample_tables))
    hits = sum(item in holdout[customer_id] for customer_id, _, item in recs)
    assert hits > 1.3 * baseline_hits
