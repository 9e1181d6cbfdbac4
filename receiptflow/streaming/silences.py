"""Inactivity alerts for stores that stop sending messages and may have stale totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions.dates import DAY, shift_timestamp, utc_date
from receiptflow.operators import spells
from receiptflow.operators.calendar import collect_distinct_dates
from receiptflow.operators.messages import decode_messages, is_valid
from receiptflow.sinks.ledger import ChangeSet, TableSpec, add_up
from receiptflow.streaming.incremental import IncrementalJob

_STORE_KEY = ["store_id"]
_ALERT_SCHEMA = (
    "store_id bigint, last_seen timestamp, resumed_at timestamp, standing bigint"
)


def _merge_time_spans(spans: DataFrame) -> DataFrame:
    bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    return spans.groupBy(_STORE_KEY).agg(*bounds)


def _apply_retractions(rows: DataFrame) -> DataFrame:
    return add_up(rows, rows.drop("standing").columns).filter("standing <> 0")


def _build_changelog(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Diff two snapshots, setting ``standing`` to 1 for inserts and -1 for retractions."""
    retractions_df = before_df.withColumn("standing", F.lit(-1))
    return _apply_retractions(
        after_df.withColumn("standing", F.lit(1)).unionByName(retractions_df)
    )


class StoreSilences(IncrementalJob):
    """Emit one alert for each gap longer than ``max_pause`` in a store's valid messages.

    The state holds each store's first and last message timestamps, plus its closed gaps, which are
    stored under every date they span. A batch therefore reads one row per store and the gaps for
    its own dates, and writes only its changes. Invalid messages are kept with a null ``store_id``
    because they still advance stream time. A late-arriving message retracts or shortens the alert
    for the gap it falls into.
    """

    tables = {
        "extents": TableSpec(
            "store_id bigint, first_at timestamp, last_at timestamp", _merge_time_spans
        ),
        "pauses": TableSpec(
            f"{_ALERT_SCHEMA}, day date", _apply_retractions, by_date="day"
        ),
        "alerts": TableSpec(_ALERT_SCHEMA, _apply_retractions),
    }

    def __init__(self, spark: SparkSession, path: str, max_pause: timedelta = DAY):
        super().__init__(spark, path)
        self.max_pause = max_pause

    def prepare(self, rows: DataFrame) -> DataFrame:
        store_id = F.when(is_valid(), F.col("store_id")).alias("store_id")
        return decode_messages(rows).select(store_id, "received_at")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        dated_df = batch_df.withColumn("day", utc_date("received_at"))
        return spells.preaggregate_sessions(
            dated_df, [*_STORE_KEY, "day"], self.max_pause
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        spans_df = self.once(self.read("extents"))
        new_sessions_df = batch_df.drop("day")
        stored_gaps_df = self.read(
            "pauses", collect_distinct_dates(batch_df, "day")
        ).drop("day", "standing")
        candidate_gaps_df = self.once(
            stored_gaps_df.join(new_sessions_df, _STORE_KEY, "left_semi").distinct()
        )
        # No new message falls into any other gap, so those gaps can be treated as activity here.
        existing_sessions_df = spells.split_sessions_by_gaps(
            spans_df.join(new_sessions_df, _STORE_KEY, "left_semi"),
            candidate_gaps_df,
            _STORE_KEY,
        )
        merged_df = spells.merge_sessions(
            existing_sessions_df.unionByName(new_sessions_df.dropna()),
            _STORE_KEY,
            self.max_pause,
        )
        closed_gap_changes_df = self.once(
            _build_changelog(spells.pauses(merged_df, _STORE_KEY), candidate_gaps_df)
        )
        updated_spans_df = _merge_time_spans(spans_df.unionByName(new_sessions_df))
        open_gap_changes_df = _build_changelog(
            self._overdue(updated_spans_df), self._overdue(spans_df)
        )
        epoch_days = F.sequence(
            *(F.unix_date(utc_date(bound)) for bound in ("last_seen", "resumed_at"))
        )
        daily_gap_changes_df = closed_gap_changes_df.withColumn(
            "day", F.explode(F.transform(epoch_days, F.date_from_unix_date))
        )
        alerts_df = closed_gap_changes_df.unionByName(
            open_gap_changes_df, allowMissingColumns=True
        )
        return ChangeSet(
            append={
                "extents": _merge_time_spans(new_sessions_df),
                "pauses": daily_gap_changes_df,
                "alerts": alerts_df,
            }
        )

    def alerts(self) -> DataFrame:
        """Return all inactivity alerts; ``resumed_at`` is null while the store is still inactive."""
        return self.read("alerts").drop("standing")

    def _overdue(self, spans_df: DataFrame) -> DataFrame:
        stream_time = spans_df.agg(F.max("last_at")).scalar()
        inactive_df = spans_df.dropna().filter(
            stream_time > shift_timestamp("last_at", self.max_pause)
        )
        return inactive_df.select(*_STORE_KEY, F.col("last_at").alias("last_seen"))
