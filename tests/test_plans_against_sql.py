"""Compare each plan that can be expressed in SQL with its reference query run in DuckDB."""

import re

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from receiptflow.plans import (
    baskets,
    customers,
    daily_totals,
    delivery,
    live_views,
    messages,
    offsets,
    publishing,
    receipts,
    recorded_batches,
    running_totals,
    store_reports,
)
from tests.compare import assert_same_rows, physical_plan, run_sql

REFERENCE_SQL_BY_PLAN = {
    running_totals.running_store_totals_stream: running_totals.RUNNING_STORE_TOTALS_SQL,
    running_totals.multi_topic_totals_stream: running_totals.MULTI_TOPIC_TOTALS_SQL,
    running_totals.running_totals_from_stored_state: (
        running_totals.RUNNING_TOTALS_FROM_STORED_STATE_SQL
    ),
    running_totals.running_totals_history: running_totals.RUNNING_TOTALS_HISTORY_SQL,
    running_totals.running_totals_updates: running_totals.RUNNING_TOTALS_UPDATES_SQL,
    running_totals.batch_sales_by_store: running_totals.BATCH_SALES_BY_STORE_SQL,
    daily_totals.daily_store_totals_stream: daily_totals.DAILY_STORE_TOTALS_SQL,
    daily_totals.daily_totals_resume: daily_totals.DAILY_TOTALS_RESUME_SQL,
    daily_totals.today_sales_report: daily_totals.TODAY_SALES_REPORT_SQL,
    daily_totals.recover_quarantined_sales: daily_totals.RECOVER_QUARANTINED_SALES_SQL,
    daily_totals.partition_store_sales: daily_totals.PARTITION_STORE_SALES_SQL,
    daily_totals.upsert_add_totals: daily_totals.UPSERT_ADD_TOTALS_SQL,
    daily_totals.upsert_totals_once_stream: daily_totals.UPSERT_TOTALS_ONCE_SQL,
    daily_totals.upsert_replace_offsets: daily_totals.UPSERT_REPLACE_OFFSETS_SQL,
    daily_totals.clean_rebuild_target: daily_totals.CLEAN_REBUILD_TARGET_SQL,
    daily_totals.backfill_daily_totals: daily_totals.BACKFILL_DAILY_TOTALS_SQL,
    daily_totals.reconcile_stored_totals: daily_totals.RECONCILE_STORED_TOTALS_SQL,
    delivery.delivery_exactly_once: delivery.DELIVERY_EXACTLY_ONCE_SQL,
    delivery.delivery_at_least_once: delivery.DELIVERY_AT_LEAST_ONCE_SQL,
    delivery.delivery_at_most_once: delivery.DELIVERY_AT_MOST_ONCE_SQL,
    publishing.coerce_receipt_drafts: publishing.COERCE_RECEIPT_DRAFTS_SQL,
    publishing.item_line_totals: publishing.ITEM_LINE_TOTALS_SQL,
    publishing.load_receipt_files: publishing.LOAD_RECEIPT_FILES_SQL,
    publishing.receipt_files_to_totals: publishing.RECEIPT_FILES_TO_TOTALS_SQL,
    messages.decode_receipts: messages.DECODE_RECEIPTS_SQL,
    messages.quarantine_messages: messages.QUARANTINE_MESSAGES_SQL,
    messages.strict_stop_positions: messages.STRICT_STOP_POSITIONS_SQL,
    messages.custom_decoder_totals: messages.CUSTOM_DECODER_TOTALS_SQL,
    messages.archive_log_stream: messages.ARCHIVE_SUMMARY_SQL,
    messages.resent_receipts: messages.RESENT_RECEIPTS_SQL,
    messages.message_field_profile: messages.MESSAGE_FIELD_PROFILE_SQL,
    offsets.starting_offsets: offsets.STARTING_OFFSETS_SQL,
    offsets.uncommitted_messages: offsets.UNCOMMITTED_MESSAGES_SQL,
    offsets.consumer_lag: offsets.CONSUMER_LAG_SQL,
    offsets.offset_gaps: offsets.OFFSET_GAPS_SQL,
    offsets.rewind_offsets_by_date: offsets.REWIND_OFFSETS_BY_DATE_SQL,
    recorded_batches.offset_range_slice: recorded_batches.OFFSET_RANGE_SLICE_SQL,
    recorded_batches.daily_totals_by_batch_time: recorded_batches.DAILY_TOTALS_BY_BATCH_TIME_SQL,
    recorded_batches.ordered_partition_upserts: recorded_batches.ORDERED_PARTITION_UPSERTS_SQL,
    recorded_batches.batch_upsert_counts: recorded_batches.BATCH_UPSERT_COUNTS_SQL,
    recorded_batches.delivery_audit: recorded_batches.DELIVERY_AUDIT_SQL,
    recorded_batches.range_continuity_audit: recorded_batches.RANGE_CONTINUITY_AUDIT_SQL,
    receipts.validate_receipts: receipts.VALIDATE_RECEIPTS_SQL,
    receipts.explode_receipt_items: receipts.EXPLODE_RECEIPT_ITEMS_SQL,
    receipts.receipt_totals: receipts.RECEIPT_TOTALS_SQL,
    receipts.processing_date_drift: receipts.PROCESSING_DATE_DRIFT_SQL,
    receipts.store_refund_summary: receipts.STORE_REFUND_SUMMARY_SQL,
    receipts.top_items_per_store: receipts.TOP_ITEMS_PER_STORE_SQL,
    receipts.unit_price_outliers: receipts.UNIT_PRICE_OUTLIERS_SQL,
    live_views.feed_health_stream: live_views.FEED_HEALTH_SQL,
    live_views.hourly_sales_stream: live_views.HOURLY_SALES_SQL,
    live_views.sliding_sales_stream: live_views.SLIDING_SALES_SQL,
    live_views.store_activity_state_stream: live_views.STORE_ACTIVITY_SQL,
    live_views.store_silence_stream: live_views.STORE_SILENCE_SQL,
    live_views.customer_visits_stream: live_views.CUSTOMER_VISITS_SQL,
    live_views.refund_match_stream: live_views.REFUND_MATCH_SQL,
    store_reports.sales_for_date: store_reports.SALES_FOR_DATE_SQL,
    store_reports.store_totals_rollup: store_reports.STORE_TOTALS_ROLLUP_SQL,
    store_reports.top_stores_daily: store_reports.TOP_STORES_DAILY_SQL,
    store_reports.store_sales_trend: store_reports.STORE_SALES_TREND_SQL,
    store_reports.store_day_anomalies: store_reports.STORE_DAY_ANOMALIES_SQL,
    store_reports.same_store_growth: store_reports.SAME_STORE_GROWTH_SQL,
    daily_totals.export_daily_totals: daily_totals.EXPORT_DAILY_TOTALS_SQL,
    daily_totals.reprocess_from_date: daily_totals.REPROCESS_FROM_DATE_SQL,
    customers.customer_retention_cohorts: customers.CUSTOMER_RETENTION_SQL,
    customers.customer_spend_summary: customers.CUSTOMER_SPEND_SUMMARY_SQL,
    baskets.item_pair_affinity: baskets.ITEM_PAIR_AFFINITY_SQL,
    baskets.frequent_item_sets: baskets.FREQUENT_ITEM_SETS_SQL,
    baskets.item_affinity_groups: baskets.ITEM_AFFINITY_GROUPS_SQL,
}


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, folder, plan):
    result = plan(spark, folder)
    expected = run_sql(folder, REFERENCE_SQL_BY_PLAN[plan])
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin", physical_plan(result)
    )
    assert_same_rows(result, expected)
