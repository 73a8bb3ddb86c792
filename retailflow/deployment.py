"""Pipeline jobs, wired to the configured topics, data lake and warehouse."""

import datetime as dt
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retailflow import schemas
from retailflow.config import Config
from retailflow.operators.joins import union_labelled
from retailflow.period import Period
from retailflow.plans import (
    compaction,
    crawler,
    curation,
    end_to_end,
    erasure,
    exports,
    publishing,
    reprocessing,
)
from retailflow.quality import validation
from retailflow.registry import (
    ANALYSES,
    AUDITS,
    LIVE_TABLES,
    MERGED_ON_READ,
    MODELS,
    REPORTS,
)
from retailflow.sources.topics import TopicFolder, Topics
from retailflow.streaming import ingest, windows
from retailflow.streaming.runtime import StreamGroup, running
from retailflow.warehouse import colocation, loads, model, updates


class Deployment:
    """Job entry points. Each public method is a CLI command that a scheduler can also call."""

    def __init__(self, spark: SparkSession, config: Config):
        self.spark = spark
        self.config = config
        self.topics = config.topics(spark)
        self.lake = config.lake(spark)
        self.warehouse = config.warehouse(spark)

    def run(self) -> None:
        """Run the pipeline end to end: publish, ingest, register, curate and load."""
        end_to_end.run_all(self.spark, self.config)

    def publish(self, once: bool = False) -> None:
        """Publish outbox events to their topics."""
        outbox = self.config.outbox_stream(self.spark)
        with self._streams(once) as streams:
            publishing.publish(
                streams, outbox, self.topics, self.config.max_message_bytes
            )

    def ingest(self, once: bool = False) -> None:
        """Stream both topics into the raw, processed and windowed tables."""
        with self._streams(once) as streams:
            ingest.ingest_lake(
                streams, self.topics, self.lake, self.config.window_lateness
            )

    def ingest_processed(self, once: bool = False) -> None:
        """Stream both topics from the earliest offsets into the processed tables only.

        Use either this or `ingest` for a given lake, not both.
        """
        topics = self.config.topics(self.spark, starting_offsets="earliest")
        with self._streams(once) as streams:
            ingest.ingest_processed(streams, topics, self.lake)

    def track(self, table: str, once: bool = False) -> None:
        """Stream updates from the topics into one of the additional live tables."""
        start_stream, inputs = LIVE_TABLES[table]
        options = (
            {"horizon": self.config.retry_horizon} if table == "new_activity" else {}
        )
        with self._streams(once) as streams:
            start_stream(streams, *map(self._input, inputs), self.lake, **options)

    def current(self, table: str) -> DataFrame:
        """Return the current snapshot of a merge-on-read live table."""
        return MERGED_ON_READ[table](self.lake).read()

    def crawl(self, layer: str) -> None:
        """Register a lake layer's new partitions and columns in the catalog."""
        config = self.config
        databases = {
            "processed": config.processed_database,
            "curated": config.curated_database,
        }
        crawler.crawl_layer(self.spark, databases[layer], f"{self.lake.root}/{layer}")

    def curate(self, day: dt.date) -> DataFrame:
        """Validate and aggregate one day of data, and overwrite that day in the warehouse."""
        return curation.run_daily(self.lake, self.lake, self.warehouse, day)

    def curate_arrivals(self) -> None:
        """Curate and load the days that have received new events since the last run."""
        with self._streams(once=True) as streams:
            end_to_end.curate_arrivals(streams, self.lake, self.warehouse)

    def backfill(
        self,
        first: dt.date | None = None,
        last: dt.date | None = None,
        name: str = "backfill",
    ) -> DataFrame:
        """Curate and load a date range, resuming any earlier backfill with the same name."""
        return curation.backfill(
            self.lake, self.lake, Period(first, last), self.warehouse, name
        )

    def load_warehouse(
        self, accounts: str | None = None, products: str | None = None
    ) -> DataFrame:
        """Load the dimensions and facts, optionally seeded from Parquet accounts and products."""

        def read_seed(path: str | None, schema) -> DataFrame | None:
            return self.spark.read.schema(schema).parquet(path) if path else None

        seeds = read_seed(accounts, schemas.USER_ACCOUNT), read_seed(
            products, schemas.CATALOG_PRODUCT
        )
        return loads.load_star(self.warehouse, self.lake, *seeds)

    def update_warehouse(self, since: dt.date) -> None:
        """Merge events published since the given date into the dimensions and facts.

        Only raw tables record the publish time, so a lake without them falls back to event date.
        """
        lake, period = self.lake, Period(first=since)
        if lake.lacks_raw_layer():
            updates.merge_events(
                self.warehouse, lake.activity(period), lake.purchases(period)
            )
        else:
            updates.update_star(self.warehouse, lake, since)

    def export(self, day: dt.date) -> DataFrame:
        """Overwrite a curated day in the external SQL warehouse; return the plan if none is set."""
        target = self.config.external_warehouse(self.spark)
        return curation.export_day(
            self.lake, day, self.config.warehouse_database, target
        )

    def colocate(self, parts: int = colocation.NUM_BUCKETS) -> None:
        """Write copies of the three fact tables, bucketed by user and by order."""
        self.warehouse.colocated.store(
            *map(self.warehouse.read, colocation.FACTS.values()), parts
        )

    def look_up(self, fact: str, key: str) -> DataFrame:
        """Return a user's orders or activity, or an order's line items, from colocated facts."""
        return self.warehouse.colocated.look_up(colocation.FACTS[fact], key)

    def reload_sales(
        self, first: dt.date | None = None, last: dt.date | None = None
    ) -> None:
        """Reload the warehouse's daily sales summary for a date range."""
        self.warehouse.create()
        loads.reload_daily_sales(self.warehouse, self.lake, Period(first, last))

    def load_exports(self, folder: str) -> None:
        """Load a folder of JSON export files into the lake's `imported` layer."""
        files = exports.read_export_folder(self.spark, folder)
        exports.load_exports(files, f"{self.lake.root}/imported")

    def compact(
        self, table: str, first: dt.date | None = None, last: dt.date | None = None
    ) -> None:
        """Compact a processed table into large files, optionally limited to a date range."""
        period = Period(first, last) if first or last else None
        compaction.compact(self.lake.processed(table), period)
        self.lake.refresh()

    def reprocess(
        self, first: dt.date | None = None, last: dt.date | None = None
    ) -> None:
        """Rebuild the processed tables from the raw tables for a date range."""
        reprocessing.reprocess(self.lake, Period(first, last))

    def restore_windows(
        self, first: dt.date | None = None, last: dt.date | None = None
    ) -> None:
        """Rebuild the sales and funnel windows from the processed tables for a date range."""
        lake, period = self.lake, Period(first, last)
        windows.SALES.restore(lake.purchases(period), lake, period)
        windows.FUNNEL.restore(lake.activity(period), lake, period)

    def erase(self, requests: str) -> None:
        """Erase the users in a Parquet table of `user_id`s from events, dimensions and facts."""
        self.warehouse.create()
        erasure.erase_users(
            self.lake, self.warehouse, self.spark.read.parquet(requests)
        )

    def republish(self, folder: str | None = None) -> None:
        """Republish raw events to the given topic folder, or to the broker by default."""
        publishing.republish(self.lake.landed(), self._resend_target(folder))

    def replay_dead_letters(self, folder: str | None = None) -> DataFrame:
        """Replay dead-letter events to the given topic folder, or to the broker by default."""
        quarantine_path = f"{self.lake.root}/quarantine/unusable_letters"
        dead_letters_df = publishing.replay_dead_letters(
            self.topics,
            self._resend_target(folder),
            quarantine_path,
            self.config.max_message_bytes,
        )
        return dead_letters_df.groupBy("outcome").count()

    def report(self, name: str, today: dt.date | None = None) -> DataFrame:
        """Run a report on the lake or the warehouse."""
        build, inputs = REPORTS[name]
        return build(*map(self._input, inputs), today or dt.datetime.now(dt.UTC).date())

    def analyze(self, name: str) -> DataFrame:
        """Run a shopper behavior analysis over the full history."""
        build, inputs = ANALYSES[name]
        return build(*map(self._input, inputs))

    def audit(self, name: str) -> DataFrame:
        """Run a data quality audit over the full history."""
        build, inputs = AUDITS[name]
        return build(*map(self._input, inputs))

    def validate(self) -> DataFrame:
        """Split the raw tables into valid and invalid records, and count the violations."""
        violations = {
            topic: validation.validate(
                raw_df, validation.RULES[topic], f"{self.lake.root}/validated/{topic}"
            )
            for topic, raw_df in self.lake.landed().items()
        }
        return (
            union_labelled("topic", violations)
            .groupBy("topic", "field", "problem")
            .count()
        )

    def train(self, name: str, day: dt.date) -> DataFrame:
        """Train a model as of a date, save it in the lake's `models` layer, and apply it."""
        fit, inputs = MODELS[name]
        return fit(*map(self._input, inputs), day, f"{self.lake.root}/models")

    def sql(self, statement: str) -> DataFrame:
        """Refresh the catalog, then run a SQL statement against its tables."""
        self.crawl("processed")
        self.crawl("curated")
        self.warehouse.create()
        self.warehouse.refresh(model.ALL_TABLES)
        return self.spark.sql(statement)

    def _streams(self, once: bool) -> AbstractContextManager[StreamGroup]:
        return running(
            self.config.checkpoint_root, None if once else self.config.trigger_interval
        )

    def _resend_target(self, folder: str | None) -> Topics:
        if folder and folder != self.config.topic_folder:
            return TopicFolder(self.spark, folder)
        if self.config.topic_folder:
            raise ValueError(
                "A topic folder has a single sender, so name another one to send to"
            )
        return self.topics

    def _input(self, name: str):
        lake, topics = self.lake, self.topics
        sources = {
            "lake": lambda: lake,
            "landed": lake.landed,
            "activity": lake.activity,
            "purchases": lake.purchases,
            "lines": lake.order_items,
            "topics": lambda: topics,
            "live_activity": partial(ingest.activity_stream, topics),
            "live_purchases": partial(ingest.purchase_stream, topics),
            "decoded_activity": partial(
                ingest.decoded_stream, topics, schemas.ACTIVITY_TOPIC
            ),
            "decoded_purchases": partial(
                ingest.decoded_stream, topics, schemas.PURCHASE_TOPIC
            ),
            **{
                table.name: partial(self.warehouse.read, table)
                for table in model.ALL_TABLES
            },
        }
        return sources[name]()
