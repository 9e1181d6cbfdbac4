"""Source and target factories shared across plans."""

from pyspark.sql import SparkSession

from receiptflow.sinks.daily_target import DailyTarget
from receiptflow.sources.tables import read_table, table_path
from receiptflow.sources.topics import TopicFolder
from receiptflow.workspace import new_scratch_path


def get_receipt_source(folder: str) -> TopicFolder:
    """Return a topic source backed by the ``receipt_log`` table in ``folder``."""
    return TopicFolder(table_path(folder, "receipt_log"))


def create_empty_target(spark: SparkSession) -> DailyTarget:
    return DailyTarget(spark, new_scratch_path(spark, "daily-target"))


def create_seeded_target(
    spark: SparkSession, folder: str, *, totals: bool = True, offsets: bool = True
) -> DailyTarget:
    """Create a daily target seeded with a copy of the stored totals and offsets in ``folder``."""
    target = create_empty_target(spark)
    target.seed(
        read_table(spark, folder, "store_day_totals") if totals else None,
        read_table(spark, folder, "stored_offsets") if offsets else None,
    )
    return target
