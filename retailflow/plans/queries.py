"""Batch jobs that run on a dataset directory and write to `output_dir` or a scratch directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.config import Config
from retailflow.functions.clock import parse_timestamp
from retailflow.operators.decode import decode_json
from retailflow.operators.joins import union_labelled
from retailflow.period import ALL_DAYS, Period, date_in
from retailflow.plans import curation, end_to_end, exports, publishing
from retailflow.schemas import TEXT, build_schema
from retailflow.sources.catalog import scratch_database
from retailflow.sources.dataset import Dataset
from retailflow.sources.lake import Lake
from retailflow.sources.scratch import materialize, output_folder
from retailflow.sources.topics import (
    LOG_TABLES,
    SOURCE_POSITION,
    TopicFolder,
    stream_files,
)
from retailflow.streaming import windows
from retailflow.streaming.runtime import running
from retailflow.warehouse.external import SqlTarget
from retailflow.warehouse.store import Warehouse

# Default processing date for the daily curation job.
PROCESSING_DAY = dt.date(2025, 3, 14)


def enrich_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed activity rows after enrichment."""
    return Dataset(spark, data_dir).activity()


def enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed purchase rows after enrichment."""
    return Dataset(spark, data_dir).purchases()


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed purchases into one row per line item, with the enriched order columns."""
    return Dataset(spark, data_dir).order_items().drop("line_index")


def daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the curated summary of paid sales by day, country and currency."""
    return curation.rebuild_summary(
        curation.SALES, *_open_dataset_and_lake(spark, data_dir, output_dir)
    )


def category_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the curated summary of paid line items by day, category and subcategory."""
    return curation.rebuild_summary(
        curation.CATEGORIES, *_open_dataset_and_lake(spark, data_dir, output_dir)
    )


def funnel_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the curated summary of funnel events by day, step, country, device and channel."""
    return curation.rebuild_summary(
        curation.FUNNEL, *_open_dataset_and_lake(spark, data_dir, output_dir)
    )


def sales_window_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Backfill the streaming sales window table for days past the broker's retention."""
    dataset, lake = _open_dataset_and_lake(spark, data_dir, output_dir)
    return windows.SALES.restore(dataset.purchases(period), lake, period).read()


def funnel_window_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Backfill the streaming funnel window table for days past the broker's retention."""
    dataset, lake = _open_dataset_and_lake(spark, data_dir, output_dir)
    return windows.FUNNEL.restore(dataset.activity(period), lake, period).read()


def daily_curation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: dt.date = PROCESSING_DAY,
) -> DataFrame:
    """Curate one day into the lake and warehouse, and return read and load metrics per summary."""
    root = output_folder(spark, output_dir)
    with scratch_database(spark) as database:
        warehouse = Warehouse(spark, f"{root}/warehouse", database)
        return curation.run_daily(
            *_open_dataset_and_lake(spark, data_dir, root), warehouse, day
        )


def external_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: dt.date = PROCESSING_DAY,
    target: SqlTarget | None = None,
    schema: str = Config.warehouse_database,
) -> DataFrame:
    """Curate one day for an external SQL warehouse, and report rows and statements per table."""
    dataset, lake = _open_dataset_and_lake(spark, data_dir, output_dir)
    curation.curate(dataset, lake, [day])
    return curation.export_day(lake, day, schema, target)


def curated_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Backfill curated tables in resumable batches, and report daily summary rows and revenue."""
    # Datasets are not partitioned by date, so each batch is a full scan. Use quarterly batches.
    return curation.backfill(
        *_open_dataset_and_lake(spark, data_dir, output_dir), period, days_per_step=92
    )


def late_arrival_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate sales with late arrivals from the purchase topic, and return new and old figures."""
    dataset, lake = _open_dataset_and_lake(spark, data_dir, output_dir)
    join_keys = ("date", "country_code", "payment_currency")
    previous_sales = curation.rebuild_summary(curation.SALES, dataset, lake).select(
        F.struct(*join_keys).alias("key"),
        F.col("orders").alias("previous_orders"),
        F.col("gross_revenue").alias("previous_revenue"),
    )
    previous_sales = materialize(previous_sales, "sales-before")
    restated_days = curation.restate_sales(dataset, dataset.unlanded_purchases(), lake)
    return (
        curation.SALES.table(lake)
        .read()
        .select(*join_keys, "orders", "gross_revenue", "unique_buyers")
        .join(previous_sales, F.struct(*join_keys) == F.col("key"), "left")
        .drop("key")
        .withColumn("restated", date_in(restated_days))
    )


def publish_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the outbox to topic logs, and return each message's topic, partition and offset."""
    topics = _publish(spark, data_dir, output_folder(spark, output_dir))
    records = union_labelled(
        "topic", {topic: topics.read(topic) for topic in LOG_TABLES}
    )
    return decode_json(records, "message_value", build_schema(event_id=TEXT)).select(
        F.col("kafka_offset").alias("outbox_id"),
        "topic",
        "message_key",
        "event_id",
        "message_value",
        *schemas.KAFKA_POSITION.names,
    )


def refused_send_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = 1_500,
    raised_max_bytes: int = 4_096,
) -> DataFrame:
    """Publish with a size limit, replay rejected messages with a higher one, and return outcomes."""
    root = output_folder(spark, output_dir)
    topics = _publish(spark, data_dir, root, max_bytes)
    dead_letters = publishing.replay_dead_letters(
        topics,
        TopicFolder(spark, f"{root}/replayed"),
        f"{root}/unusable_letters",
        raised_max_bytes,
    )
    return publishing.outbox_outcomes(topics, dead_letters)


def republish_landed_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish landed events, and return each message with its source partition and offset."""
    topics = TopicFolder(spark, f"{output_folder(spark, output_dir)}/republished")
    landed = Dataset(spark, data_dir).landed()
    publishing.republish(landed, topics)
    schema = build_schema(schemas.TOPIC_RECORD, SOURCE_POSITION)
    records = union_labelled(
        "topic", {topic: topics.read(topic, schema) for topic in landed}
    )
    return records.select(
        "topic", "source_partition", "source_offset", "message_key", "message_value"
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay events from the dead-letter queue, and return the outcome of each record."""
    root = output_folder(spark, output_dir)
    dead_letters = publishing.replay_dead_letters(
        Dataset(spark, data_dir).topics,
        TopicFolder(spark, f"{root}/replayed"),
        f"{root}/unusable_letters",
    )
    return dead_letters.select(
        *schemas.KAFKA_POSITION.names, "event_id", "error", "outcome", "target_topic"
    )


def load_json_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON export files, and return one row per parsed event or corrupt file."""
    files = Dataset(spark, data_dir).export_files()
    loaded = exports.load_exports(files, output_folder(spark, output_dir))
    dfs_by_kind = {
        "activity": loaded.activity,
        "purchase": loaded.purchases,
        "broken": loaded.broken,
    }
    return union_labelled("kind", dfs_by_kind).select(
        "file_name",
        F.coalesce("event_index", F.lit(-1)).alias("event_index"),
        "kind",
        "event_id",
        "user_id",
        parse_timestamp("timestamp").alias("event_ts"),
        "geo.city",
        "order_total",
        F.array_size("items").alias("line_count"),
    )


def outbox_to_warehouse_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from outbox to warehouse, and return the daily sales."""
    root = output_folder(spark, output_dir)
    with scratch_database(spark) as processed_db, scratch_database(
        spark
    ) as warehouse_db:
        config = Config(
            outbox=Dataset(spark, data_dir).path("event_outbox"),
            topic_folder=f"{root}/topics",
            lake_root=f"{root}/lake",
            checkpoint_root=f"{root}/checkpoints",
            warehouse_root=f"{root}/warehouse",
            processed_database=processed_db,
            warehouse_database=warehouse_db,
        )
        end_to_end.run_all(spark, config)
    return curation.SALES.table(config.lake(spark)).read().drop("processing_date")


def _publish(
    spark: SparkSession, data_dir: str, root: str, max_bytes: int | None = None
) -> TopicFolder:
    topics = TopicFolder(spark, f"{root}/topics")
    outbox = stream_files(
        spark, Dataset(spark, data_dir).path("event_outbox"), schemas.OUTBOX
    )
    with running(f"{root}/checkpoints") as streams:
        publishing.publish(streams, outbox, topics, max_bytes)
    return topics


def _open_dataset_and_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Dataset, Lake]:
    return Dataset(spark, data_dir), Lake(
        spark, f"{output_folder(spark, output_dir)}/lake"
    )
