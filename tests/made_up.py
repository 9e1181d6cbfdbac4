"""Helpers for small test datasets. All rows are synthetic, and many are deliberately malformed."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from receiptflow.schemas import SALES_TOPIC, TABLE_SCHEMAS
from receiptflow.sources.tables import stream_parquet
from receiptflow.sources.topics import TopicFolder

NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def message(store_id, *prices):
    items = [
        {"item_id": item_id, "quantity": 2, "total_price_paid": price}
        for item_id, price in enumerate(prices, start=1)
    ]
    return json.dumps(
        {"store_id": store_id, "customer_id": 1, "receipt_id": 1, "items": items}
    )


# Three receipts with the same id, which add up to 1100 for store 1 and 600 for store 2.
THREE_SALES = [
    message(1, 100.0, 200.0),
    message(2, 200.0, 400.0),
    message(1, 300.0, 500.0),
]


def make_log_record(
    offset, value, timestamp=NOON, *, topic=SALES_TOPIC, partition=0, created_at=None
):
    value = value.encode() if isinstance(value, str) else value
    return (topic, partition, offset, None, value, created_at, timestamp)


def receipt(
    store_id, customer_id, items, timestamp=NOON, *, receipt_id=1, created_at=None
):
    return (receipt_id, store_id, customer_id, items, created_at, timestamp)


def make_arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(TABLE_SCHEMAS[table_name]),
    )


def write_tables(output_dir, **rows_by_table):
    """Write every table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


class FileStreamInput:
    """A file-based streaming source for one table, where each file is read as one micro-batch."""

    def __init__(self, folder, table="receipt_log"):
        self.folder, self.table = Path(folder), table
        self.folder.mkdir()
        self.topics = TopicFolder(str(folder), {"maxFilesPerTrigger": "1"})

    def send(self, *rows):
        staging_path = self.folder / "_unfinished"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        file_index = len(list(self.folder.glob("*.parquet")))
        os.utime(staging_path, (NOON.timestamp() + file_index,) * 2)
        staging_path.rename(self.folder / f"{file_index}.parquet")

    def stream(self, spark):
        return stream_parquet(
            spark, str(self.folder), TABLE_SCHEMAS[self.table], self.topics.options
        )


def delete_last_checkpoint_commit(checkpoint_dir):
    """Delete each checkpoint's latest commit to simulate a crash right after a batch is written."""
    commit_dirs = list(Path(checkpoint_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(commit.name) for commit in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
