"""Batch and streaming readers for the project's Parquet tables, using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from receiptflow.filesystem import FileSystem
from receiptflow.schemas import TABLE_SCHEMAS

# Cap the micro-batch size so that progress is committed while processing a large backlog.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, or stream a single Parquet file."""
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so turn the file path into a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    options = options or {}
    batch_limit = {} if "maxFilesPerTrigger" in options else DEFAULT_BATCH_LIMIT
    return (
        spark.readStream.schema(schema)
        .options(**{**batch_limit, **options})
        .parquet(path)
    )
