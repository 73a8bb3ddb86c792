"""Deployment configuration shared by all jobs."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from retailflow.schemas import OUTBOX
from retailflow.sources.lake import Lake
from retailflow.sources.live_table import COMPACTION_INTERVAL_BATCHES
from retailflow.sources.topics import (
    BYTES_PER_ORDERED_SEND,
    KafkaTopics,
    TopicFolder,
    Topics,
    stream_files,
)
from retailflow.warehouse.external import JdbcTarget
from retailflow.warehouse.store import Warehouse


@dataclass(frozen=True, kw_only=True)
class Config:
    """See `config.example.toml` for what each setting means."""

    lake_root: str
    checkpoint_root: str
    warehouse_root: str
    topic_folder: str | None = None
    bootstrap_servers: str | None = None
    outbox: str | None = None
    trigger_interval: str = "30 seconds"
    records_per_trigger: int = 50_000
    files_per_trigger: int | None = None
    publish_bytes_per_send: int = BYTES_PER_ORDERED_SEND
    max_message_bytes: int | None = None
    window_lateness: str | None = None
    retry_horizon: str | None = None
    fold_every: int = COMPACTION_INTERVAL_BATCHES
    processed_database: str = "retail_processed"
    curated_database: str = "retail_curated"
    warehouse_database: str = "retail"
    broker_topics: Mapping[str, str] = field(default_factory=dict)
    broker_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    external_url: str | None = field(default=None, repr=False)
    external_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.topic_folder is None) == (self.bootstrap_servers is None):
            raise ValueError("Set exactly one of topic_folder and bootstrap_servers")

    @classmethod
    def load(cls, path: str) -> Self:
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def topics(self, spark: SparkSession, starting_offsets: str = "latest") -> Topics:
        """Return the topic backend. Kafka uses `starting_offsets` when a job has no checkpoint."""
        if self.topic_folder:
            return TopicFolder(spark, self.topic_folder, self.files_per_trigger)
        return KafkaTopics(
            spark,
            self.bootstrap_servers,
            starting_offsets,
            self.records_per_trigger,
            self.broker_topics,
            self.broker_options,
            self.publish_bytes_per_send,
        )

    def outbox_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all pending outbox files per micro-batch, as file order may not match id order."""
        if self.outbox is None:
            raise ValueError("Publishing needs the outbox setting")
        return stream_files(spark, self.outbox, OUTBOX)

    def lake(self, spark: SparkSession) -> Lake:
        return Lake(
            spark, self.lake_root, self.processed_database, fold_every=self.fold_every
        )

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.warehouse_root, self.warehouse_database)

    def external_warehouse(self, spark: SparkSession) -> JdbcTarget | None:
        if self.external_url is None:
            return None
        return JdbcTarget(spark, self.external_url, self.external_options)
