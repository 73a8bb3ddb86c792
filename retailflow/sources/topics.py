"""A common interface for topics backed by a Kafka broker or by folders of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.operators.joins import anti_join_history
from retailflow.schemas import (
    ACTIVITY_TOPIC,
    BIGINT,
    DEAD_LETTER_TOPIC,
    INT,
    PURCHASE_TOPIC,
    TOPIC_RECORD,
    build_schema,
)
from retailflow.sources import files
from retailflow.sources.tables import empty_frame

# Each topic's partition count, and its table name in a `TopicFolder`.
PARTITION_COUNTS = {ACTIVITY_TOPIC: 6, PURCHASE_TOPIC: 6, DEAD_LETTER_TOPIC: 2}
LOG_TABLES = {
    ACTIVITY_TOPIC: "activity_topic",
    PURCHASE_TOPIC: "purchase_topic",
    DEAD_LETTER_TOPIC: "dead_letter_topic",
}

# The partition and offset of a message's source record.
SOURCE_POSITION = build_schema(source_partition=INT, source_offset=BIGINT)
BYTES_PER_ORDERED_SEND = 128 * 1024 * 1024

_PRODUCER_OPTIONS = {
    "acks": "all",
    "enable.idempotence": "true",
    "compression.type": "gzip",
}


class Topics(Protocol):
    """Interface for reading and publishing to topics. Reads use the `TOPIC_RECORD` schema."""

    spark: SparkSession

    def stream(self, topic: str) -> DataFrame:
        """Read the topic as a stream."""

    def read(self, topic: str) -> DataFrame:
        """Read all records currently in the topic."""

    def send(self, topic: str, messages_df: DataFrame, in_order: bool = False) -> None:
        """Publish `message_key` and `message_value`, partitioned by key.

        Messages have a unique `sequence`. With `in_order`, each key's offsets follow that order.
        """

    def resend(self, topic: str, messages_df: DataFrame) -> None:
        """Republish messages identified by their `SOURCE_POSITION`, in any order."""


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so match the file with a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class TopicFolder:
    """Topics stored as Parquet logs under one folder, always read from the earliest offset.

    A message's `sequence` becomes its offset. Sends are therefore idempotent and always ordered
    without a shuffle, but each producer needs its own folder.
    """

    spark: SparkSession
    root: str
    files_per_trigger: int | None = None

    def path(self, topic: str) -> str:
        return f"{self.root}/{LOG_TABLES[topic]}.parquet"

    def stream(self, topic: str) -> DataFrame:
        return stream_files(
            self.spark, self.path(topic), TOPIC_RECORD, self.files_per_trigger
        )

    def read(self, topic: str, schema: StructType = TOPIC_RECORD) -> DataFrame:
        """Read the current log. Pass a wider schema to include any extra columns that were sent."""
        if not files.exists(self.spark, self.path(topic)):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(topic))

    def send(self, topic: str, messages_df: DataFrame, in_order: bool = False) -> None:
        records_df = messages_df.withColumnRenamed("sequence", "kafka_offset")
        if files.any_entry(self.spark, self.path(topic)):
            # The lower bound lets Parquet statistics skip all but the end of the log.
            min_sequence = messages_df.agg(F.min("sequence")).first()[0]
            sent_df = self.read(topic).filter(F.col("kafka_offset") >= min_sequence)
            records_df = records_df.join(sent_df, "kafka_offset", "left_anti")
        self._append(topic, records_df)

    def resend(self, topic: str, messages_df: DataFrame) -> None:
        max_offset = None
        if files.any_entry(self.spark, self.path(topic)):
            sent_df = self.read(topic, build_schema(TOPIC_RECORD, SOURCE_POSITION))
            (max_offset,) = sent_df.agg(F.max("kafka_offset")).first()
            messages_df = anti_join_history(messages_df, sent_df, SOURCE_POSITION.names)
        offset = F.monotonically_increasing_id() + (
            0 if max_offset is None else max_offset + 1
        )
        self._append(topic, messages_df.withColumn("kafka_offset", offset))

    def _append(self, topic: str, records_df: DataFrame) -> None:
        partition = F.pmod(F.hash("message_key"), F.lit(PARTITION_COUNTS[topic]))
        metadata_cols = {
            "kafka_partition": partition,
            "kafka_timestamp": F.current_timestamp(),
        }
        extra_cols = [
            name for name in records_df.columns if name not in TOPIC_RECORD.names
        ]
        output_df = records_df.withColumns(metadata_cols).select(
            *TOPIC_RECORD.names, *extra_cols
        )
        output_df.write.mode("append").parquet(self.path(topic))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires the spark-sql-kafka connector on the classpath.

    Streams continue if the broker has deleted records they have not yet read. The offset gap audit
    detects such data loss afterwards. `topic_names` maps a topic to its broker-side name where it
    differs, and `client_options` are Kafka client properties such as `security.protocol`.
    """

    spark: SparkSession
    bootstrap_servers: str
    starting_offsets: str = "latest"
    records_per_trigger: int | None = 50_000
    topic_names: Mapping[str, str] = field(default_factory=dict)
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    bytes_per_ordered_send: int = BYTES_PER_ORDERED_SEND

    def stream_options(self, topic: str) -> dict[str, str]:
        options = self._source_options(topic) | {
            "startingOffsets": self.starting_offsets
        }
        if self.records_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.records_per_trigger)
        return options

    def stream(self, topic: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.stream_options(topic)
        )
        return from_kafka_rows(reader.load())

    def read(self, topic: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._source_options(topic))
        return from_kafka_rows(reader.load())

    def sink_options(self, topic: str) -> dict[str, str]:
        return self._client(_PRODUCER_OPTIONS) | {
            "topic": self.topic_names.get(topic, topic)
        }

    def send(self, topic: str, messages_df: DataFrame, in_order: bool = False) -> None:
        """Publish with at-least-once delivery: a retried task sends its messages again."""
        chunks = (
            split_by_sequence_range(messages_df, self.bytes_per_ordered_send)
            if in_order
            else [messages_df]
        )
        for chunk_df in chunks:
            self._write(topic, to_kafka_rows(chunk_df, in_order))

    def resend(self, topic: str, messages_df: DataFrame) -> None:
        self.send(topic, messages_df)

    def _write(self, topic: str, df: DataFrame) -> None:
        df.write.format("kafka").options(**self.sink_options(topic)).save()

    def _source_options(self, topic: str) -> dict[str, str]:
        return self._client({}) | {
            "subscribe": self.topic_names.get(topic, topic),
            "failOnDataLoss": "false",
            # Split skewed partitions into offset ranges, so that a hot key is read by many tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def _client(self, defaults: Mapping[str, str]) -> dict[str, str]:
        options = {
            **defaults,
            "bootstrap.servers": self.bootstrap_servers,
            **self.client_options,
        }
        return {f"kafka.{name}": value for name, value in options.items()}


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the `TOPIC_RECORD` schema."""
    return df.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def split_by_sequence_range(
    messages_df: DataFrame, range_bytes: int
) -> list[DataFrame]:
    """Split messages into consecutive `sequence` ranges of roughly `range_bytes` each."""
    (total_bytes,) = messages_df.agg(F.sum(F.octet_length("message_value"))).first()
    if (num_ranges := -(-(total_bytes or 0) // range_bytes)) <= 1:
        return [messages_df]
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    (bounds,) = messages_df.agg(F.percentile_approx("sequence", percentiles)).first()
    sequence, bounds = F.col("sequence"), sorted(set(bounds))
    inner_ranges = [
        (sequence > low) & (sequence <= high) for low, high in pairwise(bounds)
    ]
    return [
        messages_df.filter(in_range)
        for in_range in (sequence <= bounds[0], *inner_ranges, sequence > bounds[-1])
    ]


def to_kafka_rows(messages_df: DataFrame, in_order: bool) -> DataFrame:
    """Convert messages to Kafka sink rows.

    Kafka preserves per-key order only within one producer, so `in_order` routes each key's messages
    through one task. Only the publisher requests this, for one bounded range of messages at a time.
    """
    if in_order:
        messages_df = messages_df.repartition("message_key").sortWithinPartitions(
            "sequence"
        )
    return messages_df.select(
        F.col("message_key").alias("key"), F.col("message_value").alias("value")
    )
