"""Throughput counters for activity events, purchase events and failed sends."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import DAY, time_bucket
from retailflow.operators.joins import union_labelled
from retailflow.operators.timeline import Timeline, running_sum
from retailflow.schemas import ACTIVITY_TOPIC, DEAD_LETTER_TOPIC, PURCHASE_TOPIC
from retailflow.sources.lake import Lake
from retailflow.sources.tables import Table
from retailflow.sources.topics import Topics
from retailflow.streaming.runtime import StreamGroup

log = logging.getLogger(__name__)

COUNTERS = {
    "activity": ACTIVITY_TOPIC,
    "purchases": PURCHASE_TOPIC,
    "errors": DEAD_LETTER_TOPIC,
}
INTERVAL = "10 seconds"


def track_sends(
    streams: StreamGroup, topics: Topics, lake: Lake, interval: str = INTERVAL
) -> Table:
    """Upsert each topic's record count per Kafka timestamp window, logging totals after each batch.

    Running totals are computed on read by `running_counts`. If they were stored, one late record
    would invalidate every subsequent total.
    """
    interval_counts = (
        union_labelled(
            "counter", {name: topics.stream(topic) for name, topic in COUNTERS.items()}
        )
        .groupBy(F.window("kafka_timestamp", interval))
        .agg(*(F.count_if(F.col("counter") == name).alias(name) for name in COUNTERS))
        .select(F.col("window.end").alias("interval_end"), *COUNTERS)
    )
    table = lake.aggregated("send_counts", interval_counts.schema, "interval_end")

    def process_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df, ["interval_end"])
        totals = (
            table.read().agg(*(F.sum(name).alias(name) for name in COUNTERS)).first()
        )
        log.info("Sent so far: %s", totals.asDict())

    streams.each_batch("send_counts", interval_counts, process_batch, mode="update")
    return table


def running_counts(interval_counts: DataFrame) -> DataFrame:
    """Return cumulative counts at the end of each interval. `total` excludes failed sends."""
    timeline = Timeline([], ["interval_end"], slice_by=time_bucket("interval_end", DAY))
    running_sums = {f"{name}_so_far": running_sum(name) for name in COUNTERS}
    return timeline.annotate(interval_counts, **running_sums).select(
        "interval_end",
        sum(F.col(name) for name in COUNTERS).alias("interval_records"),
        *(F.col(f"{name}_so_far").alias(name) for name in COUNTERS),
        (F.col("activity_so_far") + F.col("purchases_so_far")).alias("total"),
    )
