"""Data lake layout: Parquet tables organized in layers under one root.

raw/          all records, decoded but otherwise unchanged    by event day and hour
processed/    enriched events and order items                 by event day (and category)
aggregated/   live tables maintained by the streaming jobs    by day
curated/      daily summaries of deduplicated events          by day
screened/     decoded events that passed a streaming check    by Kafka timestamp day
validated/    raw records, split by the validation rules
imported/     events from export files
models/       saved models and their scores
quarantine/   rejected input, with the rejection reason
state/        state tables of the streaming jobs
audit/        findings and completed work of each batch run
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow import schemas
from retailflow.period import Period
from retailflow.schemas import ACTIVITY_TOPIC, PURCHASE_TOPIC, TEXT, build_schema
from retailflow.sources import catalog, files
from retailflow.sources.live_table import COMPACTION_INTERVAL_BATCHES, LiveTable
from retailflow.sources.tables import (
    EVENT_CODEC,
    WriteDistribution,
    Table,
    by_day_of,
    by_hour_of,
)

ORDER_ITEMS = "order_items"

PROCESSED_LAYOUTS = {
    ACTIVITY_TOPIC: (schemas.PROCESSED_ACTIVITY, ["date"]),
    PURCHASE_TOPIC: (schemas.PROCESSED_PURCHASE, ["date"]),
    ORDER_ITEMS: (
        build_schema(schemas.PROCESSED_LINE, odd_category=TEXT),
        ["date", "category"],
    ),
}

# File systems limit folder names to 255 bytes. Spark escapes each character below to three bytes.
_MAX_CATEGORY_BYTES = 255 - len("category=")
_ESCAPED_CHARS_PATTERN = r"""[\p{Cntrl}"#%'*/:=?\\{\[\]^]"""
_DIGEST_PREFIX = "sha256-"


@dataclass(frozen=True)
class Lake:
    """Defines the tables of a data lake and reads its processed events.

    Tables registered in `processed_database` are read through the catalog. Small deployments can
    disable `subfolders`, which subpartitions each day by hour or by category.
    """

    spark: SparkSession
    root: str
    processed_database: str | None = None
    subfolders: bool = True
    fold_every: int = COMPACTION_INTERVAL_BATCHES

    def table(self, layer: str, name: str, schema: StructType, **layout) -> Table:
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", schema.toNullable(), **layout
        )

    def daily(
        self, layer: str, name: str, schema: StructType, ts_col: str, **layout
    ) -> Table:
        """Return a table partitioned by the day of `ts_col`."""
        return self.table(
            layer, name, schema, partition_by=[by_day_of(ts_col)], **layout
        )

    def hourly(
        self, layer: str, name: str, schema: StructType, ts_col: str, **layout
    ) -> Table:
        """Return a table partitioned by the hour of `ts_col`."""
        return self.table(
            layer, name, schema, partition_by=[by_hour_of(ts_col)], **layout
        )

    def live(
        self, table: Table, key: Sequence[str], version: Sequence[str] = ()
    ) -> LiveTable:
        """Return a live table with `table`'s layout, stored in its `base` and `changes` folders."""
        base = replace(table, path=f"{table.path}/base")
        return LiveTable(base, f"{table.path}/changes", key, version, self.fold_every)

    def raw(self, topic: str) -> Table:
        schema = build_schema(
            schemas.KAFKA_METADATA, schemas.EVENT_SCHEMAS[topic], schemas.CALENDAR
        )
        partition_cols = self._levels(["date", "hour"])
        return self.table(
            "raw", topic, schema, partition_by=partition_cols, codec=EVENT_CODEC
        )

    def processed(self, name: str) -> Table:
        schema, partition_by = PROCESSED_LAYOUTS[name]
        partition_cols = self._levels(partition_by)
        return self.table(
            "processed", name, schema, partition_by=partition_cols, codec=EVENT_CODEC
        )

    def aggregated(
        self, name: str, schema: StructType, ts_col: str = "window_start"
    ) -> Table:
        return self.daily(
            "aggregated", name, schema, ts_col, spread=WriteDistribution.ONE_FILE
        )

    def screened(self, name: str, schema: StructType) -> Table:
        """Return a screened table. Writes skip the shuffle, as a batch spans only a day or two."""
        return self.daily(
            "screened",
            name,
            schema,
            "kafka_timestamp",
            spread=WriteDistribution.AS_GIVEN,
        )

    def curated(self, name: str, schema: StructType) -> Table:
        return self.table(
            "curated",
            name,
            schema,
            partition_by=["date"],
            spread=WriteDistribution.ONE_FILE,
        )

    def landed(self) -> dict[str, DataFrame]:
        """Read both raw tables without their calendar columns, keyed by source topic."""
        calendar_cols = schemas.CALENDAR.names
        return {
            topic: self.raw(topic).read().drop(*calendar_cols)
            for topic in schemas.EVENT_SCHEMAS
        }

    def lacks_raw_layer(self) -> bool:
        """Return whether any topic has a processed table but no raw table, as in lean ingestion."""
        topics = schemas.EVENT_SCHEMAS
        return any(
            self.processed(topic).exists() and not self.raw(topic).exists()
            for topic in topics
        )

    def activity(self, period: Period | None = None) -> DataFrame:
        return self._read(ACTIVITY_TOPIC, period)

    def purchases(self, period: Period | None = None) -> DataFrame:
        return self._read(PURCHASE_TOPIC, period)

    def order_items(self, period: Period | None = None) -> DataFrame:
        items_df = self._read(ORDER_ITEMS, period)
        restored_df = items_df.withColumn(
            "category", F.coalesce("odd_category", "category")
        )
        return restored_df.drop("odd_category")

    def refresh(self) -> None:
        """Refresh the registered tables so that readers see rewritten partitions."""
        for name in PROCESSED_LAYOUTS:
            if catalog_table := self._registered(name):
                self.spark.catalog.recoverPartitions(catalog_table)
                self.spark.catalog.refreshTable(catalog_table)

    def _registered(self, name: str) -> str | None:
        qualified = self.processed_database and catalog.qualified_name(
            self.processed_database, name
        )
        return (
            qualified
            if qualified and self.spark.catalog.tableExists(qualified)
            else None
        )

    def _levels(self, partition_by: list[str]) -> list[str]:
        return partition_by if self.subfolders else partition_by[:1]

    def _read(self, name: str, period: Period | None) -> DataFrame:
        table = self.processed(name)
        if catalog_table := self._registered(name):
            df = self.spark.table(catalog_table).select(table.schema.names)
        else:
            df = table.read()
        return df.filter(period.contains()) if period else df


def with_partition_safe_category(items_df: DataFrame) -> DataFrame:
    """Move categories that are unsafe as partition values to `odd_category`.

    A very long category would fail the stream, so it is partitioned by its hash. An empty one goes
    to the null partition. `Lake.order_items` restores the original values on read.
    """
    category = F.col("category")
    escaped_bytes = F.octet_length(category) + 2 * F.regexp_count(
        category, F.lit(_ESCAPED_CHARS_PATTERN)
    )
    has_valid_length = escaped_bytes.between(1, _MAX_CATEGORY_BYTES)
    is_safe = (
        has_valid_length & (category != files.NULL_PARTITION) & ~category.contains("\0")
    )
    is_safe &= ~category.startswith(_DIGEST_PREFIX)
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(category, 256))
    partition_value = F.when(is_safe, category).when(category != "", digest)
    return items_df.withColumns(
        {"category": partition_value, "odd_category": F.when(~is_safe, category)}
    )
