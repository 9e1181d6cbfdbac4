"""Decode raw topic records into messages. All operators also support streaming DataFrames."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptflow.functions import standard_layout
from receiptflow.functions.binding import optimization_barrier
from receiptflow.functions.decoders import Decoder, strict_json
from receiptflow.functions.json_values import allow_duplicate_keys
from receiptflow.functions.receipts import sum_of_prices
from receiptflow.schemas import POSITION_KEY, QUARANTINE_COLUMNS, RECEIPT_STRUCT


def subscribe(log: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter records to the given topics by exact, case-sensitive match; ``None`` keeps all."""
    if isinstance(topics, str):
        raise TypeError("topics is a list of names, not one name")
    return log if topics is None else log.filter(F.col("topic").isin(list(topics)))


def is_valid() -> Column:
    """Return whether a decoded message is valid."""
    return F.col("reason").isNull()


def decode_messages(
    log: DataFrame, decoder: Decoder = strict_json, *, store_id_type: str = "bigint"
) -> DataFrame:
    """Add the receipt fields and a rejection ``reason`` (null if valid) to every record.

    Only valid messages get ``has_items``, ``item_count`` and ``amount``. Their store id fits
    ``store_id_type``; the daily totals use ``"int"``. Spark prunes unused columns.
    """
    allow_duplicate_keys(log.sparkSession)
    for columns in _decoding_steps(decoder, store_id_type):
        log = log.withColumns(columns)
    return log.drop("_verdict", "_receipt")


def fail_on_invalid(decoded: DataFrame) -> DataFrame:
    """Fail the job on an invalid message, reporting its position in the error (strict mode)."""
    error_message = F.format_string(
        "invalid message at topic %s, partition %d, offset %d: %s",
        *POSITION_KEY,
        "reason"
    )
    # Embed the check in every column that reflects validity, so filter pushdown cannot bypass it.
    return decoded.withColumns(
        {
            name: F.when(is_valid(), F.col(name)).otherwise(
                F.raise_error(error_message)
            )
            for name in ("reason", "has_items", "item_count", "amount")
            if name in decoded.columns
        }
    )


def deduplicate_messages(decoded: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by position, keeping only the key and given columns to reduce shuffle size.

    Records at the same position are redeliveries and are identical in every column.
    """
    return decoded.select(*POSITION_KEY, *columns).distinct()


def deduplicate_sales(decoded: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per valid message with its position, store, amount and the given columns."""
    return deduplicate_messages(
        decoded.filter(is_valid()), "store_id", "amount", *columns
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages as quarantine rows, with their reasons and original bytes."""
    return decoded.filter(~is_valid()).select(QUARANTINE_COLUMNS)


@lru_cache(maxsize=16)
def _decoding_steps(
    decoder: Decoder, store_id_type: str
) -> tuple[dict[str, Column], ...]:
    """Build the columns to add, in order. Cached because streams need them every micro-batch."""
    value, validation_result, receipt = map(
        F.col, ("msg_value", "_verdict", "_receipt")
    )
    text = value.cast("string")
    use_fast_path = (
        standard_layout.matches(text) if decoder.reads_json else F.lit(False)
    )

    def choose_path(fast_path: Column, slow_path: Column) -> Column:
        return F.when(validation_result.isNull(), fast_path).otherwise(slow_path)

    store_id = choose_path(
        standard_layout.store_id(text), validation_result["store_id"]
    )
    has_items = choose_path(
        standard_layout.has_items(text), F.array_size(validation_result["prices"]) > 0
    )
    item_count = choose_path(
        standard_layout.item_count(text), F.array_size(validation_result["prices"])
    )
    prices = choose_path(standard_layout.prices(text), validation_result["prices"])
    reason = validation_result["reason"]
    if store_id_type != "bigint":
        is_out_of_range = (
            store_id.try_cast(store_id_type).isNull() & store_id.isNotNull()
        )
        reason = F.when(is_out_of_range, "store_id_out_of_range").otherwise(reason)
    return (
        {
            "_verdict": optimization_barrier(
                F.when(~use_fast_path, decoder.judge(value))
            )
        },
        {
            "_receipt": choose_path(
                F.from_json(text, RECEIPT_STRUCT), decoder.complete(validation_result)
            )
        },
        {"reason": reason},
        {
            "repaired": choose_path(F.lit(False), validation_result["repaired"]),
            "store_id": store_id,
            "customer_id": receipt["customer_id"],
            "receipt_id": receipt["receipt_id"],
            "items": receipt["items"],
            "has_items": F.when(is_valid(), has_items),
            "item_count": F.when(is_valid(), item_count),
            "amount": F.when(is_valid(), sum_of_prices(prices)),
        },
    )
