"""Message topics backed by Kafka or a Parquet folder, read as ``RECEIPT_LOG_SCHEMA`` rows."""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptflow.filesystem import FileSystem
from receiptflow.operators.messages import subscribe
from receiptflow.operators.offsets import filter_pending, end_offsets
from receiptflow.schemas import RECEIPT_LOG_SCHEMA, SALES_TOPIC, STORED_OFFSETS_SCHEMA
from receiptflow.sources.tables import stream_parquet

Topics = Sequence[str] | None


class TopicSource(Protocol):
    """Interface for reading and publishing messages. ``topics=None`` subscribes to all topics."""

    in_order: ClassVar[bool]

    def read(self, spark: SparkSession, topics: Topics) -> DataFrame:
        """Read all retained records as a batch DataFrame."""

    def stream(self, spark: SparkSession, topics: Topics) -> DataFrame:
        """Stream all retained records, followed by new ones as they arrive."""

    def resume(
        self, spark: SparkSession, topics: Topics, offsets: DataFrame
    ) -> DataFrame:
        """Stream from each stored ``next_offset``. Consumers must drop any earlier records."""

    def stream_from_latest(
        self, spark: SparkSession, topics: Topics, checkpoint: str
    ) -> DataFrame:
        """Stream the records that arrive after the job that owns ``checkpoint`` first starts."""

    def publish(self, messages: DataFrame, topic: str = SALES_TOPIC) -> None:
        """Publish the string column ``message`` as UTF-8 values without keys."""


@dataclass(frozen=True)
class TopicFolder:
    """Topics stored as Parquet files. ``options``, such as a batch limit, configure the source."""

    path: str
    options: Mapping[str, str] | None = None
    in_order: ClassVar[bool] = False

    def read(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        return subscribe(
            spark.read.schema(RECEIPT_LOG_SCHEMA).parquet(self.path), topics
        )

    def stream(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        return subscribe(
            stream_parquet(spark, self.path, RECEIPT_LOG_SCHEMA, self.options), topics
        )

    def resume(
        self, spark: SparkSession, topics: Topics, offsets: DataFrame
    ) -> DataFrame:
        return filter_pending(self.stream(spark, topics), offsets)

    def stream_from_latest(
        self, spark: SparkSession, topics: Topics, checkpoint: str
    ) -> DataFrame:
        offsets_path = f"{checkpoint}/attached_at"
        if not FileSystem(spark, offsets_path).exists(f"{offsets_path}/_SUCCESS"):
            end_offsets(self.read(spark, topics)).repartition(1).write.mode(
                "append"
            ).parquet(offsets_path)
        start_offsets = spark.read.schema(STORED_OFFSETS_SCHEMA).parquet(offsets_path)
        return filter_pending(self.stream(spark, topics), start_offsets)

    def append(self, records: DataFrame) -> None:
        """Append records with positions already assigned, such as a copy of another log."""
        records.write.mode("append").parquet(self.path)

    def publish(self, messages: DataFrame, topic: str = SALES_TOPIC) -> None:
        """Write one topic partition per task to avoid a shuffle. Use one publisher at a time."""
        spark = messages.sparkSession
        next_offset = 0
        if FileSystem(spark, self.path).exists(self.path):
            next_offset = (
                self.read(spark, [topic]).agg(F.max("msg_offset") + 1).first()[0] or 0
            )
        # The low 33 bits of this id are the row's index within its Spark partition.
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        now = F.current_timestamp()
        self.append(
            messages.select(
                F.lit(topic).alias("topic"),
                F.spark_partition_id().cast("bigint").alias("partition_id"),
                (row_index + next_offset).alias("msg_offset"),
                F.lit(None).cast("binary").alias("msg_key"),
                F.col("message").cast("binary").alias("msg_value"),
                (
                    "created_at"
                    if "created_at" in messages.columns
                    else now.alias("created_at")
                ),
                now.alias("received_at"),
            )
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Spark requires explicit starting offsets to cover every partition, so resuming first fetches
    the current partition counts from the brokers. ``options`` are passed to the connector. The
    Kafka record timestamp is used for both ``created_at`` and ``received_at``.
    """

    bootstrap_servers: str = "localhost:9092"
    options: Mapping[str, str] = field(default_factory=dict)
    in_order: ClassVar[bool] = True
    _EARLIEST: ClassVar[int] = -2
    _BATCH_RECORDS_PER_CORE: ClassVar[int] = 1_000_000

    def read(self, spark: SparkSession, topics: Topics) -> DataFrame:
        options = self.reader_options(
            topics, "earliest", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession, topics: Topics) -> DataFrame:
        return self._load(spark, topics, "earliest")

    def resume(
        self, spark: SparkSession, topics: Topics, offsets: DataFrame
    ) -> DataFrame:
        return self._load(spark, topics, self.starting_offsets(topics, offsets))

    def stream_from_latest(
        self, spark: SparkSession, topics: Topics, checkpoint: str
    ) -> DataFrame:
        return self._load(spark, topics, "latest")

    def publish(self, messages: DataFrame, topic: str = SALES_TOPIC) -> None:
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        values = messages.select(F.col("message").cast("binary").alias("value"))
        values.write.format("kafka").options(**options).save(topic=topic)

    def starting_offsets(self, topics: Topics, offsets: DataFrame) -> str:
        """Build the ``startingOffsets`` JSON. Partitions with no stored offset use earliest."""
        start_offsets = {
            topic: dict.fromkeys(range(count), self._EARLIEST)
            for topic, count in self.partition_counts(
                offsets.sparkSession, topics
            ).items()
        }
        for row in subscribe(offsets, list(start_offsets)).dropna().toLocalIterator():
            if row.partition_id in start_offsets[row.topic]:
                start_offsets[row.topic][row.partition_id] = row.next_offset
        return json.dumps(start_offsets)

    def partition_counts(self, spark: SparkSession, topics: Topics) -> dict[str, int]:
        """Fetch the partition counts of existing topics using the connector's ``AdminClient``."""
        properties = spark._jvm.java.util.Properties()
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        for key, value in options.items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        admin_client_class = spark._jvm.org.apache.kafka.clients.admin.AdminClient
        with closing(admin_client_class.create(properties)) as admin:
            existing_topics = admin.listTopics().names().get().toArray()
            topic_names = [
                name for name in existing_topics if topics is None or name in topics
            ]
            descriptions = admin.describeTopics(topic_names).allTopicNames().get()
            return {
                name: descriptions[name].partitions().size() for name in topic_names
            }

    def reader_options(
        self, topics: Topics, starting_offsets: str, cores: int
    ) -> dict[str, str]:
        """Build reader options. Defaults split large partitions across tasks and cap batch size."""
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * self._BATCH_RECORDS_PER_CORE),
            **self.options,
            **subscription,
            "startingOffsets": starting_offsets,
        }

    def _load(
        self, spark: SparkSession, topics: Topics, starting_offsets: str
    ) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        options = self.reader_options(topics, starting_offsets, cores)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECEIPT_LOG_SCHEMA``."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("created_at"),
        F.col("timestamp").alias("received_at"),
    )
