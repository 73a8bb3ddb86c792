"""Event delivery audits: offset gaps, late arrivals, schema drift and orphan keys."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.functions import clock, json_text
from retailflow.operators.timeline import Timeline, preceding
from retailflow.schemas import KAFKA_METADATA

OFFSETS_PER_SLICE = 100_000

# Allowed lateness: 5 minutes for streaming windows, and about a day for the daily batch run.
ON_TIME_THRESHOLD = dt.timedelta(minutes=5)
LATE_THRESHOLD = dt.timedelta(hours=24)


def offset_gaps(
    landed: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Find missing offset ranges, with the Kafka timestamps before and after each gap.

    A topic has few partitions, so each is split into offset ranges to increase parallelism.
    """
    offset = F.col("kafka_offset")
    prev_offset = F.col("before.kafka_offset")
    slice_by = F.call_function("div", offset, F.lit(offsets_per_slice))
    records = Timeline(["kafka_partition"], ["kafka_offset"], slice_by).annotate(
        landed.select(KAFKA_METADATA.names).distinct(),
        before=preceding(F.struct("kafka_offset", "kafka_timestamp")),
    )
    return records.filter(offset - prev_offset > 1).select(
        "kafka_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.col("before.kafka_timestamp").alias("sent_before"),
        F.col("kafka_timestamp").alias("sent_after"),
    )


def arrival_delays(landed: DataFrame) -> DataFrame:
    """Count records per send date, bucketed by the delay from event time to Kafka timestamp."""
    event_ts = clock.parse_timestamp("timestamp").alias("event_ts")
    records = landed.select(*KAFKA_METADATA.names, event_ts).distinct()
    sent_date = clock.utc_date("kafka_timestamp")
    delay_sec = (
        F.unix_micros("kafka_timestamp") - F.unix_micros("event_ts")
    ) / 1_000_000
    on_time_sec = ON_TIME_THRESHOLD.total_seconds()
    late_sec = LATE_THRESHOLD.total_seconds()
    delay_buckets = {
        "unreadable": delay_sec.isNull(),
        "early": delay_sec < 0,
        "on_time": delay_sec.between(0, on_time_sec),
        "late": (delay_sec > on_time_sec) & (delay_sec <= late_sec),
        "very_late": delay_sec > late_sec,
        "earlier_day": clock.utc_date("event_ts") < sent_date,
    }
    return records.groupBy(sent_date.alias("sent_date")).agg(
        F.count("*").alias("record_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in delay_buckets.items()
        ),
        F.max(delay_sec).alias("max_delay_sec"),
    )


def detect_schema_drift(records: DataFrame, schema: StructType) -> DataFrame:
    """Profile a topic's top-level fields and JSON types, flagging which names are in `schema`."""
    payload = F.col("message_value")
    return (
        records.filter(json_text.is_object(payload))
        .select("kafka_timestamp", F.inline(json_text.field_types(payload)))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field").isin(schema.names))
    )


def find_orphan_keys(df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Find non-null `join_key` values missing from `dimension`, with row counts and date ranges."""
    referenced_keys = (
        df.filter(F.col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return referenced_keys.join(dimension, join_key, "left_anti").withColumnRenamed(
        join_key, "missing_id"
    )
