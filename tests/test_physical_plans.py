"""Tests that the core jobs' physical plans retain the optimizations they rely on at scale."""

import re

import pytest

from receiptflow.plans import (
    daily_totals,
    offsets,
    receipts,
    running_totals,
    store_reports,
)
from tests.compare import executed_plan, physical_plan


@pytest.fixture
def plan_of(spark, sample_tables):
    return lambda build_query: physical_plan(build_query(spark, sample_tables))


def test_totals_validate_each_message_once_and_skip_full_parse(spark, sample_tables):
    updates_df = running_totals.running_totals_updates(spark, sample_tables)
    plan = executed_plan(updates_df)
    assert plan.count("RLIKE(cast(msg_value") == 1
    assert sum("parseJson" in operator for operator in plan.splitlines()) == 1
    assert plan.count("regexp_extract_all(cast(msg_value") == 1
    assert "StructField(customer_id,LongType" not in plan
    assert "EqualTo(topic,sales_receipts)" in physical_plan(updates_df)
    assert "partial_sum" in plan


def test_deduplication_does_not_shuffle_message_payloads(plan_of):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*", plan_of(daily_totals.partition_store_sales)
    )
    assert exchange_inputs
    assert not any("msg_value" in columns for columns in exchange_inputs)


def test_receipt_totals_prune_item_schema_to_price_field(plan_of):
    for build_query in (receipts.receipt_totals, running_totals.batch_sales_by_store):
        assert "items:array<struct<total_price_paid:double>>" in plan_of(build_query)


def test_offset_reports_do_not_read_message_payloads(plan_of):
    assert "msg_value" not in plan_of(offsets.consumer_lag)


def test_report_date_filter_is_pushed_down_to_file_scan(plan_of):
    assert "EqualTo(sale_date," in plan_of(store_reports.sales_for_date)


def test_rankings_apply_window_group_limit_before_shuffle(plan_of):
    for build_query in (receipts.top_items_per_store, store_reports.top_stores_daily):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(build_query))


def test_stored_offset_filter_is_pushed_down_to_file_scan(plan_of):
    plan = plan_of(offsets.uncommitted_messages)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,", plan)
    assert "Join" not in plan
