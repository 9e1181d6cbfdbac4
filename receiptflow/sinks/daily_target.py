"""Sink for the daily job: totals per store and date, and the offsets they cover."""

from collections.abc import Collection, Mapping
from contextlib import ExitStack
from datetime import UTC, date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.dates import local_date, start_of_day, utc_date
from receiptflow.functions.decoders import Decoder
from receiptflow.operators import seen_positions, totals
from receiptflow.operators.calendar import collect_distinct_dates
from receiptflow.operators.messages import decode_messages, is_valid, rejected_messages
from receiptflow.operators.offsets import filter_pending, filter_consumed
from receiptflow.operators.receipts import (
    filter_countable_receipts,
    is_countable,
    with_validation_result,
)
from receiptflow.schemas import (
    TOPIC_PARTITION_KEY,
    RECEIPTS_SCHEMA,
    STORE_DAY_KEY,
    STORE_DAY_TOTALS_SCHEMA,
)
from receiptflow.sinks.consumer_target import ConsumerTarget, to_progress_rows
from receiptflow.sinks.ledger import ChangeSet, TableSpec
from receiptflow.workspace import cached, materialize


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*STORE_DAY_KEY).agg(
        F.sum("total_sales_price").alias("total_sales_price"),
        F.max("version").alias("version"),
    )


def _build_date_predicate(dates: Collection[date]) -> str:
    return "sale_date IN ({})".format(
        ", ".join(f"DATE '{day}'" for day in sorted(dates))
    )


class DailyTarget(ConsumerTarget):
    """Totals by store and processing date. Store ids must fit in 32 bits.

    The sale date is derived from the time the message reached the topic, in time zone ``zone``,
    so it is stable across replays. With ``by_batch_time``, the batch's wall-clock time is used.
    """

    tables = {
        "totals": TableSpec(
            f"{STORE_DAY_TOTALS_SCHEMA}, version bigint",
            _merge_totals,
            by_date="sale_date",
        ),
        "backfill_quarantine": TableSpec(
            f"{RECEIPTS_SCHEMA}, reasons array<string>, sale_date date"
        ),
        **ConsumerTarget.tables,
    }
    store_id_type = "int"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        zone: str = "UTC",
        by_batch_time: bool = False,
    ):
        super().__init__(spark, path)
        self.zone = zone
        self.by_batch_time = by_batch_time

    def results(self, receipts: DataFrame) -> Mapping[str, DataFrame]:
        batch_totals = totals.daily_totals(
            receipts, self._date_of(F.col("received_at"))
        )
        return {"totals": self._versioned(batch_totals)}

    def totals(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the committed totals, optionally filtered to ``dates``."""
        return self.read("totals", dates).drop("version")

    def backfill_quarantine(self) -> DataFrame:
        """Return the archived receipts rejected by backfills, with their ``reasons``."""
        return self.read("backfill_quarantine")

    def today(self) -> date | None:
        """Return the sale date of the latest message, or ``None`` if none has been consumed."""
        return (
            self.read("offsets")
            .agg(self._date_of(F.max("latest_received_at")))
            .first()[0]
        )

    def report(self, report_date: date | None = None) -> DataFrame:
        """Return each store's committed total for ``report_date`` (default: ``today()``)."""
        report_date = report_date or self.today()
        sales = totals.get_sales_for_date(
            self.totals([report_date] if report_date else []), report_date
        )
        return sales.select(F.lit(report_date).cast("date").alias("report_date"), "*")

    def seed(
        self,
        stored_totals: DataFrame | None = None,
        stored_offsets: DataFrame | None = None,
    ) -> None:
        """Initialize the target from another consumer's tables. The target must be empty."""
        self.create()
        if any(self.has_data(name) for name in self.tables):
            raise ValueError(f"{self.path} already holds data; truncate it first")
        rows = {}
        if stored_totals is not None:
            rows["totals"] = self._versioned(stored_totals)
        if stored_offsets is not None:
            rows["offsets"] = to_progress_rows(stored_offsets)
        self.commit(ChangeSet(append=rows))

    def add_amounts(self, deltas: DataFrame) -> None:
        """Additively upsert ``(store_id, sale_date, amount)`` rows, ignoring non-finite amounts.

        Only the aggregated ``deltas`` are written. A null total is treated as 0 when added to.
        """
        base = self.manifest()
        delta_totals = (
            totals.filter_finite_amounts(deltas)
            .groupBy(*STORE_DAY_KEY)
            .agg(totals.total())
        )
        self.commit(
            ChangeSet(append={"totals": self._versioned(delta_totals)}), based_on=base
        )

    def replace_offsets(self, new_offsets: DataFrame) -> None:
        """Overwrite the next offset of the given partitions and reset their counters.

        Offsets may move backwards. Messages at or above a lowered offset will be consumed and
        added to the totals again.
        """
        base = self.manifest()
        unaffected_rows = {
            name: self.read(name).join(new_offsets, TOPIC_PARTITION_KEY, "left_anti")
            for name in ("offsets", "seen")
            if name == "offsets" or self.has_data(name)
        }
        offsets = unaffected_rows["offsets"].unionByName(to_progress_rows(new_offsets))
        self.commit(
            ChangeSet(replace={**unaffected_rows, "offsets": offsets}, rewinds=True),
            based_on=base,
        )

    def rewind_to(self, from_date: date, log: DataFrame) -> None:
        """Delete the totals on or after ``from_date`` so that the next run reprocesses them.

        ``log`` is the retained log of all the target's source topics; only positions and
        timestamps are read. A single commit deletes the totals and quarantined messages and
        rewinds the offsets. Messages from earlier dates above the new offsets stay marked as
        consumed.
        """
        if self.by_batch_time:
            raise ValueError(
                "sales dated by the clock cannot be recounted for their dates"
            )
        base = self.manifest()
        cutoff = start_of_day(from_date, self.zone)
        replay_predicate = f"received_at >= timestamp_seconds({cutoff.timestamp():.0f})"
        if log.filter(f"NOT {replay_predicate}").isEmpty():
            raise ValueError(
                f"the log does not reach back before {from_date}; rebuild instead"
            )
        start_offsets = (
            log.filter(replay_predicate)
            .groupBy(TOPIC_PARTITION_KEY)
            .agg(F.min("msg_offset").alias("next_offset"))
        )
        start_offsets = materialize(start_offsets, "rewind")

        cutoff_utc_date = cutoff.astimezone(UTC).date()
        pre_cutoff_log = log.filter(f"NOT {replay_predicate}")
        already_consumed = filter_consumed(
            filter_pending(pre_cutoff_log, start_offsets), self.resume_offsets()
        )
        seen_bitmaps = seen_positions.build_position_bitmaps(already_consumed)
        with ExitStack() as stack:
            # Bitmaps are keyed by UTC date, so in other time zones the cutoff falls inside one.
            if cutoff > start_of_day(cutoff_utc_date):
                boundary_log = pre_cutoff_log.filter(
                    utc_date("received_at") == cutoff_utc_date
                )
                boundary_bitmaps = stack.enter_context(
                    cached(seen_positions.build_position_bitmaps(boundary_log))
                )
                retained_bitmaps = seen_positions.with_seen_bits(
                    boundary_bitmaps, lambda dates: self.read("seen", dates)
                )
                retained_bitmaps = retained_bitmaps.withColumn(
                    "bits", F.col("seen_before")
                ).drop("seen_before")
                seen_bitmaps = seen_positions.merge(
                    seen_bitmaps.unionByName(retained_bitmaps)
                )
            changes = ChangeSet(
                append={"seen": seen_bitmaps},
                replace={"offsets": self._set_back(start_offsets)},
                delete={
                    "totals": f"sale_date >= DATE '{from_date}'",
                    "seen": f"seen_date >= DATE '{cutoff_utc_date}'",
                    "quarantine": replay_predicate,
                },
                rewinds=True,
            )
            self.commit(changes, based_on=base)

    def backfill(self, receipts: DataFrame) -> None:
        """Recompute and overwrite the totals of only those dates that have a countable receipt.

        The same commit replaces the ``backfill_quarantine`` rows for every date in ``receipts``,
        so the backfill is idempotent.
        """
        base = self.manifest()
        sale_date = local_date("received_at", self.zone)
        rejected = with_validation_result(receipts.filter(~is_countable())).withColumn(
            "sale_date", sale_date
        )
        with cached(
            totals.daily_totals(filter_countable_receipts(receipts), sale_date)
        ) as new_totals:
            rows = {
                "totals": self._versioned(new_totals),
                "backfill_quarantine": rejected,
            }
            dates_per_table = collect_distinct_dates(
                new_totals, "sale_date"
            ), collect_distinct_dates(receipts, sale_date)
            delete_predicates = {
                name: _build_date_predicate(dates)
                for name, dates in zip(rows, dates_per_table)
                if dates
            }
            self.commit(ChangeSet(append=rows, delete=delete_predicates), based_on=base)

    def recover(self, decoder: Decoder) -> None:
        """Retry the quarantined messages with a more lenient ``decoder``.

        Recovered messages are removed from quarantine in the same commit that adds their sales.
        """
        base = self.manifest()
        decoded = decode_messages(
            self.quarantine(), decoder, store_id_type=self.store_id_type
        )
        with cached(decoded.drop("customer_id", "receipt_id", "items")) as messages:
            recovered = messages.filter(is_valid())
            appends = {
                **self.results(recovered),
                "offsets": self._progress(recovered, False),
            }
            replacements = {"quarantine": rejected_messages(messages)}
            self.commit(ChangeSet(append=appends, replace=replacements), based_on=base)

    def rebuild(self, log: DataFrame) -> None:
        """Truncate the target, then reload the retained log in a single batch."""
        self.truncate()
        self.consume(log)

    def _set_back(self, start_offsets: DataFrame) -> DataFrame:
        """Return the offsets capped at ``start_offsets``, with those partitions' counters reset."""
        stored_offsets = self.read("offsets")
        start_offset = F.col("start")
        capped_offsets = stored_offsets.join(
            start_offsets.withColumnRenamed("next_offset", "start"), TOPIC_PARTITION_KEY
        ).select(
            *TOPIC_PARTITION_KEY,
            F.when(
                F.isnotnull("next_offset"), F.least("next_offset", start_offset)
            ).alias("next_offset"),
            F.when(
                F.isnotnull("resume_offset"), F.least("resume_offset", start_offset)
            ).alias("resume"),
        )
        reset_rows = (
            to_progress_rows(capped_offsets)
            .withColumn("resume_offset", F.col("resume"))
            .drop("resume")
        )
        return stored_offsets.join(
            start_offsets, TOPIC_PARTITION_KEY, "left_anti"
        ).unionByName(reset_rows)

    def _versioned(self, df: DataFrame) -> DataFrame:
        """Add the next commit's ``version``, which exports use to detect changed dates."""
        return df.withColumn("version", F.lit(self.manifest().version + 1))

    def _date_of(self, received_at: Column) -> Column:
        return local_date(
            F.current_timestamp() if self.by_batch_time else received_at, self.zone
        )
