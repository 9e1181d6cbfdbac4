"""Tests for the topic, file and demo data sources. Hosts and file contents are synthetic."""

import json

from pyspark.sql import functions as F

from receiptflow.plans.offsets import starting_offsets
from receiptflow.schemas import SALES_TOPIC, WEB_TOPIC
from receiptflow.sources.files import load_receipts, read_file_folder
from receiptflow.sources.synthetic import DemoChainConfig
from receiptflow.sources.topics import KafkaTopics, TopicFolder, from_kafka_records
from tests.compare import assert_same_rows
from tests.made_up import NOON, THREE_SALES, make_df, make_log_record


def test_kafka_resumes_from_stored_offsets_and_defaults_to_earliest(spark, monkeypatch):
    monkeypatch.setattr(KafkaTopics, "partition_counts", lambda *_: {"a": 3, "b": 1})
    kafka = KafkaTopics("broker.invalid:9092", {"maxOffsetsPerTrigger": "9"})
    stored = make_df(
        spark, "stored_offsets", [("a", 0, 2**40), ("a", 1, None), ("c", 0, 4)]
    )

    options = kafka.reader_options(
        ["a", "b"], kafka.starting_offsets(["a", "b"], stored), cores=64
    )

    start_offsets = json.loads(options.pop("startingOffsets"))
    assert start_offsets == {"a": {"0": 2**40, "1": -2, "2": -2}, "b": {"0": -2}}
    assert options["subscribe"] == "a,b"
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert options["maxOffsetsPerTrigger"] == "9"
    assert options["minPartitions"] == "64"
    assert json.loads(kafka.starting_offsets(None, stored)) == start_offsets


def test_converts_kafka_records_to_log_schema(spark):
    records = spark.createDataFrame(
        [(None, b"{}", SALES_TOPIC, 3, 8, NOON)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    expected = make_df(
        spark, "receipt_log", [make_log_record(8, "{}", partition=3, created_at=NOON)]
    )
    assert from_kafka_records(records).dtypes == expected.dtypes
    assert_same_rows(from_kafka_records(records), expected)


def test_offsets_increase_across_publish_calls(spark, tmp_path):
    topics = TopicFolder(f"{tmp_path}/topics")
    for start, num_partitions in [(0, 3), (10, 2)]:
        numbers = spark.range(start, start + 10, numPartitions=num_partitions)
        topics.publish(numbers.select(F.col("id").cast("string").alias("message")))

    log = sorted(
        topics.read(spark).select("partition_id", "msg_offset", "msg_value").collect()
    )
    assert len({row[:2] for row in log}) == 20
    first_partition_values = [
        int(row.msg_value) for row in log if row.partition_id == 0
    ]
    assert first_partition_values == [0, 1, 2, 10, 11, 12, 13, 14]


def test_starting_offsets_are_written_as_one_json_object(
    spark, awkward_tables, tmp_path
):
    starting_offsets(spark, awkward_tables, f"{tmp_path}/starts")
    (file,) = tmp_path.glob("starts/*.txt")
    assert json.loads(file.read_text()) == {
        SALES_TOPIC: {"0": 64, "1": 0, "2": 0, "8": 5},
        WEB_TOPIC: {"0": 2**40, "1": 0},
    }


def test_loads_valid_files_and_retains_malformed_files(spark, tmp_path):
    text = "[\r\n" + ",\r\n".join(THREE_SALES) + "\r\n]"
    contents = {
        "whole": text.encode(),
        "cut": text[:-1].encode(),
        "latin": b'["t\xe9n"]',
    }
    (tmp_path / "files").mkdir()
    for name, content in contents.items():
        (tmp_path / "files" / name).write_bytes(content)

    loaded = load_receipts(
        read_file_folder(spark, f"{tmp_path}/files"), f"{tmp_path}/table"
    )

    name = F.substring_index("file_id", "/", -1)
    assert_same_rows(
        loaded.elements.select(
            name, "element_no", "store_id", "items.total_price_paid"
        ),
        [
            ("whole", 1, 1, [100.0, 200.0]),
            ("whole", 2, 2, [200.0, 400.0]),
            ("whole", 3, 1, [300.0, 500.0]),
        ],
    )
    assert_same_rows(
        loaded.unreadable.select(name, F.col("file_text").cast("binary")),
        [("cut", contents["cut"]), ("latin", contents["latin"])],
    )


def test_demo_receipts_cover_expected_value_ranges(spark):
    rows = DemoChainConfig().receipts(spark, 2000).collect()
    items = [item for row in rows for item in row["items"]]
    unit_prices = [item.total_price_paid / item.quantity for item in items]

    assert sorted(row.receipt_id for row in rows) == list(range(100_001, 102_001))
    assert {row.store_id for row in rows} == set(range(1, 21))
    assert all(1 <= row.customer_id <= 100_000 for row in rows)
    assert {len(row["items"]) for row in rows} == set(range(1, 11))
    assert {item.item_id for item in items} == set(range(1, 101))
    assert {item.quantity for item in items} == set(range(1, 11))
    assert 1 <= min(unit_prices) < 2 and 99 < max(unit_prices) <= 100


def test_demo_receipts_depend_on_seed_but_not_on_partitioning(spark):
    single_partition_rows = (
        DemoChainConfig()
        .receipts_for(spark.range(50, numPartitions=1), F.col("id"))
        .collect()
    )
    assert DemoChainConfig().receipts(spark, 50).collect() == single_partition_rows
    assert (
        DemoChainConfig(seed=1).receipts(spark, 50).collect() != single_partition_rows
    )
