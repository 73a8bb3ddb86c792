"""Read a dataset: a directory of input tables, each stored as a Parquet file or directory."""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow import schemas
from retailflow.functions.clock import DAY
from retailflow.operators import enrich
from retailflow.operators.decode import decode_records
from retailflow.period import Period
from retailflow.session import tune_session
from retailflow.sources.topics import TopicFolder

# Default as-of date (`today`) for queries over a dataset.
SNAPSHOT_DAY = dt.date(2025, 3, 20)


class EventTables(Protocol):
    """Interface to the three processed event tables, implemented by `Dataset` and `Lake`.

    If a period is given, only its dates are read. Otherwise all rows are returned, including
    those with unparseable timestamps.
    """

    def activity(self, period: Period | None = None) -> DataFrame: ...

    def purchases(self, period: Period | None = None) -> DataFrame: ...

    def order_items(self, period: Period | None = None) -> DataFrame: ...


def event_dates(events: EventTables, period: Period | None = None) -> DataFrame:
    """Return the `date` of every activity and purchase row."""
    return (
        events.activity(period)
        .select("date")
        .union(events.purchases(period).select("date"))
    )


@dataclass(frozen=True)
class LandedEvents:
    """Processed event tables derived from landed DataFrames keyed by source topic."""

    landed: Mapping[str, DataFrame]

    def sent(self, first: dt.date | None = None, before: dt.date | None = None) -> Self:
        """Filter to rows whose Kafka timestamp is in the UTC date range [`first`, `before`).

        Either bound may be omitted.
        """
        condition, kafka_timestamp = F.lit(True), F.col("kafka_timestamp")
        if first:
            condition &= kafka_timestamp >= F.lit(f"{first}T00:00:00Z").cast(
                "timestamp"
            )
        if before:
            condition &= kafka_timestamp < F.lit(f"{before}T00:00:00Z").cast(
                "timestamp"
            )
        return LandedEvents(
            {topic: df.filter(condition) for topic, df in self.landed.items()}
        )

    def activity(self, period: Period | None = None) -> DataFrame:
        return _process_for_period(
            enrich.process_activity, self.landed[schemas.ACTIVITY_TOPIC], period
        )

    def purchases(self, period: Period | None = None) -> DataFrame:
        return _process_for_period(
            enrich.process_purchases, self.landed[schemas.PURCHASE_TOPIC], period
        )

    def order_items(self, period: Period | None = None) -> DataFrame:
        return enrich.order_lines(self.purchases(period))


@dataclass(frozen=True)
class Dataset:
    """Reader that enriches landed events on read, so reports can run without building a lake."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        tune_session(self.spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    @property
    def topics(self) -> TopicFolder:
        return TopicFolder(self.spark, self.root)

    def landed_activity(self) -> DataFrame:
        return self._read("user_activity", schemas.LANDED_ACTIVITY)

    def landed_purchases(self) -> DataFrame:
        return self._read("purchases", schemas.LANDED_PURCHASE)

    def landed(self) -> dict[str, DataFrame]:
        """Return both landed tables, keyed by source topic."""
        return {
            schemas.ACTIVITY_TOPIC: self.landed_activity(),
            schemas.PURCHASE_TOPIC: self.landed_purchases(),
        }

    def accounts(self) -> DataFrame:
        return self._read("user_accounts", schemas.USER_ACCOUNT)

    def products(self) -> DataFrame:
        return self._read("product_catalog", schemas.CATALOG_PRODUCT)

    def chargebacks(self) -> DataFrame:
        return self._read("chargebacks", schemas.CHARGEBACK)

    def export_files(self) -> DataFrame:
        return self._read("export_files", schemas.EXPORT_FILE)

    def activity(self, period: Period | None = None) -> DataFrame:
        return _process_for_period(
            enrich.process_activity, self.landed_activity(), period
        )

    def purchases(self, period: Period | None = None) -> DataFrame:
        return _process_for_period(
            enrich.process_purchases, self.landed_purchases(), period
        )

    def order_items(self, period: Period | None = None) -> DataFrame:
        return enrich.order_lines(self.purchases(period))

    def unlanded_purchases(self) -> DataFrame:
        """Decode and process the purchase topic records that have not been ingested yet."""
        records = self.topics.read(schemas.PURCHASE_TOPIC)
        return enrich.process_purchases(decode_records(records, schemas.PURCHASE_EVENT))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


def _near(landed: DataFrame, period: Period | None) -> DataFrame:
    """Pre-filter landed rows on the raw timestamp string to enable Parquet predicate pushdown.

    The string starts with the producer's local date, which is within a day of the UTC date,
    so the range is padded by one day on each side.
    """
    raw_timestamp = F.col("timestamp")
    if period and period.first and period.first > dt.date.min:
        landed = landed.filter(raw_timestamp >= (period.first - DAY).isoformat())
    if period and period.last and period.last < dt.date.max - DAY:
        landed = landed.filter(raw_timestamp < (period.last + 2 * DAY).isoformat())
    return landed


def _process_for_period(
    transform: Callable[[DataFrame], DataFrame],
    landed: DataFrame,
    period: Period | None,
) -> DataFrame:
    processed = transform(_near(landed, period))
    return processed.filter(period.contains()) if period else processed
