"""Explicit schemas and key columns. The library never uses schema inference."""

ITEM_STRUCT = "struct<item_id: bigint, quantity: int, total_price_paid: double>"
RECEIPT_STRUCT = f"struct<store_id: bigint, customer_id: bigint, receipt_id: bigint, items: array<{ITEM_STRUCT}>>"
RECEIPT_FIELDS = ("store_id", "customer_id", "receipt_id", "items")

RECEIPT_LOG_SCHEMA = """topic string, partition_id bigint, msg_offset bigint, msg_key binary,
    msg_value binary, created_at timestamp, received_at timestamp"""
RECEIPTS_SCHEMA = f"""receipt_id bigint, store_id bigint, customer_id bigint, items array<{ITEM_STRUCT}>,
    created_at timestamp, received_at timestamp"""
RECEIPT_FILES_SCHEMA = "file_id bigint, file_text string"
RECEIPT_DRAFTS_SCHEMA = (
    "draft_id bigint, store_id string, customer_id string, receipt_id string"
)
ITEM_ORDERS_SCHEMA = "line_id bigint, draft_id bigint, item_id string, quantity string, unit_price string"
STORE_DAY_TOTALS_SCHEMA = "store_id bigint, sale_date date, total_sales_price double"
STORED_OFFSETS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"
BATCH_RANGES_SCHEMA = """batch_time timestamp, topic string, partition_id bigint, from_offset bigint,
    until_offset bigint"""
TOTAL_DELTAS_SCHEMA = "txn_id bigint, store_id bigint, sale_date date, amount double"
QUARANTINE_SCHEMA = """topic string, partition_id bigint, msg_offset bigint, received_at timestamp,
    reason string, msg_value binary"""

TABLE_SCHEMAS = {
    "receipt_log": RECEIPT_LOG_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
    "receipt_files": RECEIPT_FILES_SCHEMA,
    "receipt_drafts": RECEIPT_DRAFTS_SCHEMA,
    "item_orders": ITEM_ORDERS_SCHEMA,
    "store_day_totals": STORE_DAY_TOTALS_SCHEMA,
    "stored_offsets": STORED_OFFSETS_SCHEMA,
    "batch_ranges": BATCH_RANGES_SCHEMA,
    "total_deltas": TOTAL_DELTAS_SCHEMA,
}

TOPIC_PARTITION_KEY = ["topic", "partition_id"]
POSITION_KEY = [*TOPIC_PARTITION_KEY, "msg_offset"]
QUARANTINE_COLUMNS = [*POSITION_KEY, "received_at", "reason", "msg_value"]
STORE_DAY_KEY = ["store_id", "sale_date"]

SALES_TOPIC = "sales_receipts"
WEB_TOPIC = "sales_receipts_web"
