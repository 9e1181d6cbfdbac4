"""A Spark session tuned for these jobs. The library works with any other session too."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Settings from spark-submit or the cluster take precedence over these defaults.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write small results with many date partitions in parallel instead of in a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing a year of date partitions on the driver is faster than scheduling a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Each task aggregates sketches for thousands of stores. By default, Spark falls back to
    # sort-based aggregation at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the spark-submit setting."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("receiptflow")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    set_conf_defaults(spark, _SQL_DEFAULTS)
    return spark


def set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. Streams and caches started inside the block retain them."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
