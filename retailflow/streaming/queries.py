"""Streaming jobs that process all available data in a dataset folder's topics and then stop.

Tables and checkpoints are written to `output_dir` or to scratch space. Rerunning a job with the
same `output_dir` resumes from its checkpoints and processes only newly added topic files.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.clock import parse_timestamp
from retailflow.operators.joins import union_labelled
from retailflow.schemas import (
    ACTIVITY_TOPIC,
    EVENT_SCHEMAS,
    LANDED_PURCHASE,
    KAFKA_POSITION,
    PURCHASE_TOPIC,
)
from retailflow.sources.dataset import Dataset
from retailflow.sources.lake import ORDER_ITEMS, Lake
from retailflow.sources.scratch import output_folder
from retailflow.sources.topics import stream_files
from retailflow.streaming import (
    checkouts,
    counters,
    ingest,
    screening,
    trending,
    users,
    visits,
    windows,
)
from retailflow.streaming.ingest import activity_stream, purchase_stream
from retailflow.streaming.runtime import StreamGroup, running

# Revenue column for each lake output that has one.
_AMOUNT_COLUMNS = {
    "raw/purchases": "order_total",
    "processed/purchases": "order_total",
    "processed/order_items": "item_revenue",
    "aggregated/sales": "total_revenue",
}


def stream_lake_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full ingestion and return each output's daily row count and revenue."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        tables = ingest.ingest_lake(streams, dataset.topics, lake)
    dfs_by_table = {}
    for table in tables:
        name = table.path.removeprefix(f"{lake.root}/")
        amount = (
            F.col(_AMOUNT_COLUMNS[name]) if name in _AMOUNT_COLUMNS else F.lit(None)
        )
        dfs_by_table[name] = table.read_stored().select("date", amount.alias("amount"))
    return (
        union_labelled("output_name", dfs_by_table)
        .groupBy("output_name", "date")
        .agg(F.count("*").alias("row_count"), money.total("amount").alias("amount"))
    )


def stream_processed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the processed tables and return daily counts by channel, order size or category."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        ingest.ingest_processed(streams, dataset.topics, lake)
    dfs_by_table = {
        ACTIVITY_TOPIC: lake.activity().withColumnRenamed("channel", "bucket"),
        PURCHASE_TOPIC: lake.purchases().withColumnRenamed("order_size", "bucket"),
        ORDER_ITEMS: lake.order_items().withColumnRenamed("category", "bucket"),
    }
    return (
        union_labelled("table_name", dfs_by_table)
        .groupBy("table_name", "date", "bucket")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
        )
    )


def land_raw_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the activity topic into the raw layer and return all decoded records."""
    return _land(spark, data_dir, output_dir, ACTIVITY_TOPIC)


def land_raw_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the purchase topic into the raw layer and return all decoded records."""
    return _land(spark, data_dir, output_dir, PURCHASE_TOPIC)


def stream_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both topics and return the quarantined messages with their error reasons."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        quarantine_table = screening.split_unusable(streams, dataset.topics, lake)
    return quarantine_table.read()


def stream_dedupe_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the purchase topic, excluding events that have already been landed."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        decoded = ingest.decoded_stream(dataset.topics, PURCHASE_TOPIC)
        landed = stream_files(spark, dataset.path("purchases"), LANDED_PURCHASE)
        deduplicated_table = screening.pass_new_purchases(
            streams, decoded, lake, landed
        )
    return deduplicated_table.read().select(
        "event_id",
        *KAFKA_POSITION.names,
        "order_id",
        "user_id",
        F.col("payment.status").alias("payment_status"),
        "order_total",
        parse_timestamp("timestamp").alias("event_ts"),
    )


def stream_dedupe_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Deduplicate the decoded activity topic, optionally only within a send-time `horizon`."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        decoded = ingest.decoded_stream(dataset.topics, ACTIVITY_TOPIC)
        deduplicated_table = screening.pass_new_activity(
            streams, decoded, lake, horizon
        )
    return deduplicated_table.read()


def topic_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running counts of activity, purchase and failed sends at ten-second intervals."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = counters.track_sends(streams, dataset.topics, lake)
    return counters.running_counts(table.read())


def stream_sales_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: str = windows.SALES_WINDOW,
) -> DataFrame:
    """Aggregate paid sales by window, country and currency, including all late purchases."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = windows.SALES.of_length(length).track(
            streams, purchase_stream(dataset.topics), lake
        )
    return table.read()


def stream_funnel_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: str = windows.FUNNEL_WINDOW,
) -> DataFrame:
    """Aggregate activity by window, event type, country and device, with exact distinct counts."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = windows.FUNNEL.of_length(length).track(
            streams, activity_stream(dataset.topics), lake
        )
    return table.read()


def stream_funnel_windows_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the funnel windows with approximate distinct counts, which need far less state."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = windows.track_estimated_funnel(
            streams, activity_stream(dataset.topics), lake
        )
    return table.read()


def stream_payment_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute failure rates per payment method over 30-minute sliding windows and flag outages."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = windows.track_payment_failures(
            streams, purchase_stream(dataset.topics), lake
        )
    return table.read()


def stream_trending_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each hour's top ten products by distinct add-to-cart sessions."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        activity = activity_stream(dataset.topics)
        table = trending.track_trending(streams, activity, dataset.products(), lake)
    return table.read()


def stream_checkout_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each checkout and whether its session paid within the next 30 minutes."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        activity = activity_stream(dataset.topics)
        purchases = purchase_stream(dataset.topics)
        table = checkouts.track_checkouts(streams, activity, purchases, lake)
    return table.read()


def stream_user_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's activity into visits, split by inactivity gaps over 30 minutes."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = visits.track_visits(streams, activity_stream(dataset.topics), lake)
    return table.read()


def stream_user_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the user dimension after seeding it from accounts and upserting streamed activity."""
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = users.track_users(
            streams, activity_stream(dataset.topics), dataset.accounts(), lake
        )
    return table.read().drop(*KAFKA_POSITION.names)


def _land(
    spark: SparkSession, data_dir: str, output_dir: str | None, topic: str
) -> DataFrame:
    with _streaming_job(spark, data_dir, output_dir) as (streams, dataset, lake):
        table = ingest.land_raw(streams, dataset.topics, lake, topic)
    event_columns = EVENT_SCHEMAS[topic].names
    return table.read().select(
        *KAFKA_POSITION.names, *event_columns, "year", "month", "day", "hour"
    )


@contextmanager
def _streaming_job(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Iterator[tuple[StreamGroup, Dataset, Lake]]:
    output_root = output_folder(spark, output_dir)
    with running(f"{output_root}/checkpoints") as streams:
        yield streams, Dataset(spark, data_dir), Lake(spark, f"{output_root}/lake")
