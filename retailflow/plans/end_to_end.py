"""Run the full pipeline incrementally, from unpublished outbox events to warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.config import Config
from retailflow.operators.joins import union_all
from retailflow.period import create_dates_df, collect_distinct_days
from retailflow.plans import crawler, curation, publishing
from retailflow.schemas import BIGINT, DATE, build_schema
from retailflow.sources.lake import PROCESSED_LAYOUTS, Lake
from retailflow.sources.tables import Table
from retailflow.streaming import ingest
from retailflow.streaming.runtime import StreamGroup, running
from retailflow.warehouse.store import Warehouse


def curation_log(lake: Lake) -> Table:
    """Return the audit table of dates completed by each `curate_arrivals` micro-batch."""
    schema = build_schema(date=DATE, batch=BIGINT)
    return lake.table("audit", "curated_arrivals", schema, partition_by=["batch"])


def curate_arrivals(streams: StreamGroup, lake: Lake, warehouse: Warehouse) -> None:
    """Register, curate and load every day with new rows in the processed tables, regardless of age.

    The stream's checkpoint tracks which files have been processed, so a late event triggers a
    restatement of its day and unchanged days are not read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df)
        if lake.processed_database:
            layer_folder = f"{lake.root}/processed"
            crawler.crawl_layer(
                lake.spark, lake.processed_database, layer_folder, only=[None, *days]
            )
        curation.curate(lake, lake, days, warehouse)
        completed_df = create_dates_df(lake.spark, days).withColumn(
            "batch", F.lit(batch_id)
        )
        curation_log(lake).replace(completed_df)

    dates_df = union_all(
        lake.processed(name).stream().select("date") for name in PROCESSED_LAYOUTS
    )
    streams.each_numbered_batch("curate", dates_df, process_batch)


def run_all(spark: SparkSession, config: Config) -> None:
    """Publish the outbox, ingest the topics, then register, curate and load the new data.

    Each stage reads the previous stage's output and resumes from its own checkpoint, so the
    pipeline is safe to rerun after an interruption.
    """
    topics = config.topics(spark, starting_offsets="earliest")
    lake = config.lake(spark)
    with running(config.checkpoint_root) as streams:
        publishing.publish(
            streams, config.outbox_stream(spark), topics, config.max_message_bytes
        )
        streams.catch_up()
        ingest.ingest_processed(
            streams, topics, lake, keep_unidentified=True, preview_rows=0
        )
        streams.catch_up()
        curate_arrivals(streams, lake, config.warehouse(spark))
