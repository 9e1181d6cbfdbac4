"""DuckDB common table expressions (CTEs) shared by the plans' ``*_SQL`` constants."""


def utc_date_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def interval_start_sql(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def json_integer_sql(value: str, integer_type: str = "BIGINT") -> str:
    text = f"CAST({value} AS VARCHAR)"
    return f"TRY_CAST(regexp_extract({text}, '^-?[0-9]+$') AS {integer_type})"


def decoded_sql(source: str) -> str:
    """Build the ``decoded`` CTE: ``source`` plus ``doc``, ``reason``, ``store_id`` and ``amount``."""
    return f"""
    parsed AS (
        SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS doc
        FROM (SELECT *, try(decode(msg_value)) AS text FROM {source})
    ),
    fields AS (
        SELECT *,
            {json_integer_sql("doc -> '$.store_id'")} AS store_id,
            json_extract(doc, '$.items[*]') AS lines,
            [json_extract(line, '$.total_price_paid') FOR line IN lines] AS prices,
            [TRY_CAST(CAST(price AS VARCHAR) AS DOUBLE) FOR price IN prices] AS paid
        FROM parsed
    ),
    judged AS (
        SELECT *, CASE
            WHEN msg_value IS NULL THEN 'null_value'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
            WHEN coalesce(json_type(doc, '$.store_id'), 'NULL') = 'NULL' THEN 'missing_store_id'
            WHEN NOT regexp_full_match(CAST(doc -> '$.store_id' AS VARCHAR), '-?[0-9]+')
                THEN 'bad_store_id'
            WHEN store_id IS NULL THEN 'store_id_out_of_range'
            WHEN coalesce(json_type(doc, '$.items'), 'NULL') = 'NULL' THEN 'missing_items'
            WHEN json_type(doc, '$.items') <> 'ARRAY'
                OR list_bool_or([json_type(line) IS DISTINCT FROM 'OBJECT' FOR line IN lines])
                THEN 'bad_items'
            WHEN list_bool_or([coalesce(json_type(p), 'NULL') = 'NULL' FOR p IN prices])
                THEN 'missing_total_price_paid'
            WHEN list_bool_or([json_type(p) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') FOR p IN prices])
                THEN 'bad_price'
            WHEN list_bool_or([isfinite(p) IS NOT TRUE FOR p IN paid]) THEN 'non_finite_price'
        END AS reason
        FROM fields
    ),
    decoded AS (
        SELECT *,
            CASE WHEN reason IS NULL THEN len(paid) END AS item_count,
            CASE WHEN reason IS NULL THEN coalesce(list_sum(paid), 0) END AS amount
        FROM judged
    )"""


# ``decoded`` contains every delivered record and ``messages`` deduplicates them by log position.
# ``valid`` keeps those that pass validation; ``daily`` also requires a store ID that fits the
# 32-bit column in the daily totals.
WITH_MESSAGES = f"""
    WITH {decoded_sql("receipt_log")},
    messages AS (
        SELECT DISTINCT ON (topic, partition_id, msg_offset) *,
            {utc_date_sql("received_at")} AS sale_date
        FROM decoded
    ),
    valid AS (FROM messages WHERE reason IS NULL),
    daily AS (FROM valid WHERE store_id BETWEEN -2147483648 AND 2147483647)"""

# ``lenient`` contains the valid messages plus successfully repaired ones, flagged ``recovered``.
WITH_REPAIRS = rf"""{WITH_MESSAGES},
    readable AS (
        SELECT sale_date, coalesce(text, array_to_string(
            [chr(CAST('0x' || byte AS INT)) FOR byte IN regexp_extract_all(hex(msg_value), '..')],
            ''
        )) AS body
        FROM messages WHERE reason IS NOT NULL
    ),
    repaired AS (
        SELECT sale_date,
            TRY_CAST(trim(regexp_extract(
                CAST(doc -> '$.store_id' AS VARCHAR), '^(-?[0-9]+|"[0-9]+")$'
            ), '"') AS BIGINT) AS store_id,
            [TRY_CAST(trim(regexp_extract(
                CAST(json_extract(line, '$.total_price_paid') AS VARCHAR),
                '^(-?[0-9].*|"-?[0-9]+(\.[0-9]+)?")$'
            ), '"') AS DOUBLE) FOR line IN json_extract(doc, '$.items[*]')] AS paid
        FROM (SELECT sale_date, CASE WHEN json_valid(body) THEN body END AS doc FROM readable)
        WHERE json_type(doc, '$.items') = 'ARRAY'
    ),
    lenient AS (
        SELECT store_id, sale_date, amount, false AS recovered FROM valid
        UNION ALL
        SELECT store_id, sale_date, coalesce(list_sum(paid), 0), true FROM repaired
        WHERE store_id IS NOT NULL AND len([p FOR p IN paid IF isfinite(p)]) = len(paid)
    )"""

# ``countable`` contains receipts with a store ID and a valid amount; ``lines`` has their line items.
WITH_RECEIPTS = f"""
    WITH RECURSIVE priced AS (
        SELECT *, row_number() OVER () AS row_no, {utc_date_sql("received_at")} AS sale_date,
            CASE WHEN len([item FOR item IN items IF isfinite(item.total_price_paid)]) = len(items)
                THEN coalesce(list_sum([item.total_price_paid FOR item IN items]), 0)
            END AS amount
        FROM receipts
    ),
    countable AS (FROM priced WHERE store_id IS NOT NULL AND amount IS NOT NULL),
    lines AS (
        SELECT row_no, store_id, customer_id, receipt_id, received_at,
            CAST(generate_subscripts(items, 1) AS INT) AS item_no, unnest(items, max_depth := 2)
        FROM countable
    )"""

WITH_BASKETS = f"""{WITH_RECEIPTS},
    bought AS MATERIALIZED (
        SELECT DISTINCT row_no, item_id FROM lines
        WHERE item_id IS NOT NULL AND total_price_paid > 0
    ),
    all_baskets AS (SELECT count(DISTINCT row_no) FROM bought),
    item_baskets AS (SELECT item_id, count(*) AS n FROM bought GROUP BY ALL),
    pairs AS (
        SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_count
        FROM bought a JOIN bought b ON a.row_no = b.row_no AND a.item_id < b.item_id
        GROUP BY ALL
    ),
    counted_pairs AS (
        SELECT pairs.*, a.n AS baskets_a, b.n AS baskets_b
        FROM pairs
        JOIN item_baskets a ON a.item_id = item_a
        JOIN item_baskets b ON b.item_id = item_b
    )"""
