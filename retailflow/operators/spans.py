"""Group each key's events into sessions separated by an inactivity gap."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.clock import shift_timestamp, time_bucket


def to_spans(events: DataFrame, keys: Sequence[str], gap: dt.timedelta) -> DataFrame:
    """Aggregate events into one span (`start`, `end`) per key and time bucket of length `gap`.

    Inactivity within a bucket cannot exceed `gap`, so no session boundary is lost. The number of
    spans per key is bounded by the number of buckets, regardless of event volume.
    """
    return (
        events.groupBy(*keys, time_bucket("event_ts", gap).alias("slot"))
        .agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("end"))
        .drop("slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: dt.timedelta) -> DataFrame:
    """Add the `merged_start` and `merged_end` of the session that each span belongs to.

    Spans may overlap. A new session starts only after inactivity longer than `gap`.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.coalesce(
        F.col("start") > shift_timestamp(prev_max_end, gap), F.lit(True)
    )
    return (
        spans.withColumn("merged_start", F.when(is_new_session, F.col("start")))
        .withColumn("merged_start", F.max("merged_start").over(window))
        .withColumn(
            "merged_end", F.max("end").over(Window.partitionBy(*keys, "merged_start"))
        )
    )
