"""Read files that each contain a single, possibly multiline, JSON array of receipts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.functions import json_values as json
from receiptflow.functions.binding import optimization_barrier
from receiptflow.operators.messages import decode_messages
from receiptflow.schemas import RECEIPT_FIELDS


class UnpackedFiles(NamedTuple):
    """One row per array element, and one row per file that is not a valid JSON array."""

    elements: DataFrame
    unreadable: DataFrame


def read_file_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a folder as a row of ``file_id`` (its path) and ``file_text``."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("path").alias("file_id"),
        F.col("content").cast("string").alias("file_text"),
    )


def explode_json_files(files: DataFrame) -> DataFrame:
    """Return one row per array element, with its ``element_no`` and its JSON text as ``message``.

    A file that is not a standard UTF-8 JSON array yields a single row instead, with ``readable``
    set to false and ``file_text`` preserved.
    """
    json.allow_duplicate_keys(files.sparkSession)
    elements = optimization_barrier(
        json.split_array(json.decode_utf8(F.col("file_text")))
    )
    is_readable = F.col("elements").isNotNull()
    return (
        files.select("file_id", "file_text", elements.alias("elements"))
        .withColumns(
            {
                "readable": is_readable,
                "file_text": F.when(~is_readable, F.col("file_text")),
            }
        )
        .select("file_id", "file_text", "readable", F.posexplode_outer("elements"))
        .filter(F.col("pos").isNotNull() | ~F.col("readable"))
        .select(
            "file_id",
            "file_text",
            "readable",
            (F.col("pos") + 1).alias("element_no"),
            F.col("col").alias("message"),
        )
    )


def unpack_messages(files: DataFrame, output_path: str) -> UnpackedFiles:
    """Write the array elements as messages to ``output_path``, along with unreadable files."""
    return _write_by_readability(explode_json_files(files), output_path)


def load_receipts(files: DataFrame, output_path: str) -> UnpackedFiles:
    """Write the array elements as typed receipts to ``output_path``, along with unreadable files.

    An invalid field becomes null without affecting other fields. ``reason`` explains why a
    receipt cannot be included in the totals.
    """
    exploded = explode_json_files(files).withColumn(
        "msg_value", F.col("message").cast("binary")
    )
    receipts = decode_messages(exploded).select(
        "file_id", "file_text", "readable", "element_no", *RECEIPT_FIELDS, "reason"
    )
    return _write_by_readability(receipts, output_path)


def _write_by_readability(df: DataFrame, output_path: str) -> UnpackedFiles:
    df.write.partitionBy("readable").parquet(output_path)
    written = df.sparkSession.read.schema(df.schema).parquet(output_path)
    return UnpackedFiles(
        written.filter("readable").drop("readable", "file_text"),
        written.filter("NOT readable").select("file_id", "file_text"),
    )
