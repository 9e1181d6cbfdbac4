"""Commit results atomically with their source offsets for exactly-once processing."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.functions.decoders import Decoder, strict_json
from receiptflow.functions.numbers import sum_or_zero
from receiptflow.operators import seen_positions
from receiptflow.operators.messages import (
    decode_messages,
    fail_on_invalid,
    is_valid,
    rejected_messages,
)
from receiptflow.operators.offsets import filter_pending
from receiptflow.schemas import TOPIC_PARTITION_KEY, POSITION_KEY, QUARANTINE_SCHEMA
from receiptflow.sinks.ledger import ChangeSet, TransactionalStore, TableSpec
from receiptflow.workspace import cached

logger = logging.getLogger(__name__)


def _merge_progress(rows: DataFrame) -> DataFrame:
    max_columns = ("next_offset", "resume_offset", "latest_received_at")
    return rows.groupBy(*TOPIC_PARTITION_KEY).agg(
        *(F.max(name).alias(name) for name in max_columns),
        *(F.sum(name).alias(name) for name in ("valid_count", "total_sales_price")),
    )


def to_progress_rows(stored_offsets_df: DataFrame) -> DataFrame:
    """Build offsets table rows that mark everything below each ``next_offset`` as consumed."""
    return stored_offsets_df.withColumns(
        {
            "resume_offset": F.col("next_offset"),
            "latest_received_at": F.lit(None).cast("timestamp"),
            "valid_count": F.lit(0),
            "total_sales_price": F.lit(0.0),
        }
    )


class ConsumerTarget(TransactionalStore):
    """Base sink for a consumer's progress and quarantine tables. Subclasses add result tables.

    Per partition, ``next_offset`` is one past the highest offset read, and everything below
    ``resume_offset`` is known to be consumed. With a broker, which delivers in order, the two are
    equal. Files may arrive out of order, so for file sources the exact offsets consumed above
    ``resume_offset`` are tracked as bitmaps in the ``seen`` table.
    """

    tables = {
        "offsets": TableSpec(
            """topic string, partition_id bigint, next_offset bigint, resume_offset bigint,
            latest_received_at timestamp, valid_count bigint, total_sales_price double""",
            _merge_progress,
        ),
        "seen": TableSpec(
            seen_positions.BITMAP_SCHEMA, seen_positions.merge, by_date="seen_date"
        ),
        "quarantine": TableSpec(QUARANTINE_SCHEMA),
    }
    store_id_type = "bigint"
    needed_columns: Sequence[str] = ()

    def results(self, receipts_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to append to each result table for a batch of new, valid messages."""
        return {}

    def offsets(self) -> DataFrame:
        """Return each partition's next offset, valid message count and sales total."""
        return self.read("offsets").drop("resume_offset", "latest_received_at")

    def resume_offsets(self) -> DataFrame:
        """Return safe starting offsets as ``next_offset``; null means start from the earliest."""
        return self.read("offsets").select(
            *TOPIC_PARTITION_KEY, F.col("resume_offset").alias("next_offset")
        )

    def quarantine(self) -> DataFrame:
        return self.read("quarantine")

    def consume(
        self,
        log_df: DataFrame,
        *,
        in_order: bool = False,
        decoder: Decoder = strict_json,
        strict: bool = False,
        after_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit the results, rejected messages and offsets of all unconsumed records.

        ``in_order`` assumes broker ordering guarantees: positions are unique within a call, and no
        later call has a new record with a lower offset. This skips deduplication, so only
        aggregates are shuffled, not messages.
        ``after_commit`` is called with the new, valid messages once they are committed. Offsets are
        checked first, so previously consumed messages are not decoded again.
        """
        self.create()
        base_manifest = self.manifest()
        with ExitStack() as stack:
            unread_df, new_bitmaps_df = stack.enter_context(self._unread(log_df))
            if unread_df is None:
                return
            messages_df = stack.enter_context(
                cached(self._decoded(unread_df, decoder, in_order))
            )
            checked_df = fail_on_invalid(messages_df) if strict else messages_df
            # Safe to collect: one row per topic partition, regardless of batch size.
            progress = self._progress(checked_df, in_order).toArrow()
            message_count, rejected_count = (
                sum(progress[name].to_pylist()) for name in ("count", "rejected")
            )
            if not message_count:
                return
            valid_df = messages_df.filter(is_valid())
            offsets_df = self.spark.createDataFrame(progress).coalesce(1)
            appends = {**self.results(valid_df), "offsets": offsets_df}
            if rejected_count:
                appends["quarantine"] = rejected_messages(messages_df).hint("rebalance")
            if not in_order:
                appends["seen"] = (
                    seen_positions.build_position_bitmaps(messages_df)
                    if new_bitmaps_df is None
                    else new_bitmaps_df
                )
            self.commit(ChangeSet(append=appends), based_on=base_manifest)
            logger.info(
                "%s: committed %d messages, %d rejected",
                self.path,
                message_count,
                rejected_count,
            )
            if after_commit:
                after_commit(valid_df)

    @contextmanager
    def _unread(
        self, log_df: DataFrame
    ) -> Iterator[tuple[DataFrame | None, DataFrame | None]]:
        """Yield the unconsumed records and their offset bitmaps.

        The records are ``None`` if the bitmaps show no new offsets. The bitmaps are ``None`` if
        they were not needed to filter the records.
        """
        pending_df = (
            filter_pending(log_df, self.resume_offsets())
            if self.has_data("offsets")
            else log_df
        )
        if not self.has_data("seen"):
            yield pending_df, None
            return
        with (
            cached(
                seen_positions.build_position_bitmaps(pending_df)
            ) as incoming_bitmaps_df,
            cached(
                seen_positions.with_seen_bits(
                    incoming_bitmaps_df, partial(self.read, "seen")
                )
            ) as bitmaps_df,
        ):
            count_exprs = "count_if(seen_before <> bits)", "count_if(seen_before <> 0)"
            new_block_count, duplicate_block_count = bitmaps_df.selectExpr(
                *count_exprs
            ).first()
            if duplicate_block_count:
                pending_df = (
                    seen_positions.flag_new_records(
                        pending_df, bitmaps_df, duplicate_block_count
                    )
                    .filter("is_new")
                    .drop("is_new")
                )
            yield (
                pending_df if new_block_count else None
            ), seen_positions.get_unseen_bitmaps(bitmaps_df)

    def _decoded(
        self, log_df: DataFrame, decoder: Decoder, in_order: bool
    ) -> DataFrame:
        decoded_df = decode_messages(
            log_df, decoder, store_id_type=self.store_id_type
        ).select(
            *POSITION_KEY,
            *("received_at", "reason", "store_id", "amount", *self.needed_columns),
            F.when(~is_valid(), F.col("msg_value")).alias("msg_value"),
        )
        return decoded_df if in_order else decoded_df.distinct()

    @staticmethod
    def _progress(messages_df: DataFrame, in_order: bool) -> DataFrame:
        """Build each partition's offsets table row, with ``count`` and ``rejected`` counts."""
        next_offset = F.max("msg_offset") + 1
        return messages_df.groupBy(*TOPIC_PARTITION_KEY).agg(
            next_offset.alias("next_offset"),
            F.when(F.lit(in_order), next_offset).alias("resume_offset"),
            F.max("received_at").alias("latest_received_at"),
            F.count("amount").alias("valid_count"),
            sum_or_zero("amount").alias("total_sales_price"),
            F.count("*").alias("count"),
            F.count("reason").alias("rejected"),
        )
