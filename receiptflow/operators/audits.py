"""Audit topics for blocking invalid messages, duplicate payloads and actual field usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.functions import json_values as json
from receiptflow.functions import standard_layout
from receiptflow.functions.binding import bind, optimization_barrier
from receiptflow.functions.decoders import Decoder, strict_json
from receiptflow.functions.numbers import sum_or_zero
from receiptflow.functions.receipts import to_message
from receiptflow.operators.messages import (
    decode_messages,
    deduplicate_messages,
    deduplicate_sales,
)
from receiptflow.operators.skew import join_lookup
from receiptflow.operators.totals import total
from receiptflow.schemas import ITEM_STRUCT, TOPIC_PARTITION_KEY, POSITION_KEY
from receiptflow.workspace import materialize


def find_strict_mode_stops(log: DataFrame, decoder: Decoder = strict_json) -> DataFrame:
    """Return each partition's strict-mode stop offset, totals before it and blocked message count."""
    amounts = materialize(
        deduplicate_messages(decode_messages(log, decoder), "amount"), "amounts"
    )
    stop_offsets = (
        amounts.filter(F.isnull("amount"))
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(F.min("msg_offset").alias("stop_offset"))
    )
    is_before_stop = F.isnull("stop_offset") | (
        F.col("msg_offset") < F.col("stop_offset")
    )
    return (
        join_lookup(amounts, stop_offsets, TOPIC_PARTITION_KEY, "left")
        .groupBy(*TOPIC_PARTITION_KEY, "stop_offset")
        .agg(
            F.count_if(is_before_stop).alias("passed_count"),
            sum_or_zero(F.when(is_before_stop, F.col("amount"))).alias("passed_sales"),
            F.count_if(~is_before_stop).alias("blocked_count"),
        )
    )


def totals_with_decoder(log: DataFrame, decoder: Decoder = strict_json) -> DataFrame:
    """Return each store's message count, repaired count and sales total using ``decoder``."""
    return (
        deduplicate_sales(decode_messages(log, decoder), "repaired")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("repaired").alias("recovered_count"),
            total(),
        )
    )


def find_duplicate_payloads(log: DataFrame) -> DataFrame:
    """Find byte-identical valid payloads at multiple log positions, with the earliest of each.

    Payloads are compared by SHA-256 digest, so the raw bytes are never shuffled.
    """
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    earliest = F.min(F.struct("received_at", *POSITION_KEY))
    return (
        deduplicate_sales(decode_messages(log), "received_at", digest)
        .groupBy("digest", "store_id", "amount")
        .agg(F.count("*").alias("copy_count"), earliest.alias("first"))
        .filter(F.col("copy_count") > 1)
        .select(
            *(f"first.{name}" for name in POSITION_KEY),
            "store_id",
            "copy_count",
            ((F.col("copy_count") - 1) * F.col("amount")).alias("extra_sales"),
        )
    )


def profile_fields(log: DataFrame) -> DataFrame:
    """Count occurrences of each receipt and item field by JSON type.

    Standard-layout messages without nulls differ structurally only in their item count. They are
    grouped by that count, and one representative message is parsed per group.
    """
    json.allow_duplicate_keys(log.sparkSession)
    value = F.col("msg_value")
    item_count = F.col("length")
    zero = F.lit(0)
    text = value.cast("string")
    is_standard = standard_layout.matches(text) & ~text.contains("null")
    with_item_count = log.withColumn(
        "length", F.when(is_standard, standard_layout.item_count(text))
    )
    message_groups = (
        deduplicate_messages(
            with_item_count,
            item_count,
            F.when(item_count.isNull(), value).alias("msg_value"),
        )
        .groupBy("topic", item_count, value)
        .agg(F.count("*").alias("messages"))
    )
    placeholder_items = F.array_repeat(
        F.struct(zero, zero, zero).cast(ITEM_STRUCT), item_count
    )
    example = F.nvl2(
        item_count,
        to_message(zero, zero, zero, placeholder_items),
        json.decode_utf8(value),
    )
    # Index 0 holds distinct fields for message counts; index 1 holds all for occurrence counts.
    field_lists = F.array(F.array_distinct("fields"), "fields")
    return (
        message_groups.withColumn(
            "fields",
            optimization_barrier(bind(json.parse(example), _extract_field_types)),
        )
        .select(
            "topic", "messages", F.posexplode(field_lists).alias("list_no", "fields")
        )
        .select("topic", "messages", "list_no", F.inline("fields"))
        .groupBy("topic", "scope", "field_name", "json_type")
        .agg(
            F.sum(F.when(F.col("list_no") == 1, F.col("messages"))).alias(
                "occurrence_count"
            ),
            F.sum(F.when(F.col("list_no") == 0, F.col("messages"))).alias(
                "message_count"
            ),
        )
    )


def _extract_field_types(message: Column) -> Column:
    """Return the scope, name and JSON type of every field in a message and its item objects."""

    def extract_fields(objects: Column, scope: str) -> Column:
        maps = F.array_compact(objects.try_cast("array<map<string, variant>>"))
        fields = F.transform(
            F.flatten(F.transform(maps, F.map_entries)),
            lambda field: F.struct(
                F.lit(scope).alias("scope"),
                field["key"].alias("field_name"),
                json.json_type(field["value"]).alias("json_type"),
            ),
        )
        return F.coalesce(fields, F.array())

    items = F.try_variant_get(message, "$.items", "variant")
    return F.concat(
        extract_fields(F.array(message), "receipt"), extract_fields(items, "item")
    )
