"""Sessionize each user's activity into visits, regardless of client-reported session ids.

Spark's session windows cannot update a visit once it is written, and they shuffle all of a user's
events to one task. Instead, events are stored in a table partitioned by hour. Each batch merges its
events into the stored visits and recounts only the affected visits, from the partitions they span.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.clock import HOUR, MINUTE, shift_timestamp, time_bucket
from retailflow.functions.labels import is_type
from retailflow.operators.joins import union_all
from retailflow.operators.spans import merge_spans, to_spans
from retailflow.period import collect_epoch_hours
from retailflow.schemas import BIGINT, BOOLEAN, TIMESTAMP, TEXT, build_schema
from retailflow.sources.lake import Lake
from retailflow.sources.live_table import LiveTable
from retailflow.sources.scratch import cached
from retailflow.sources.tables import DerivedPartition, Table
from retailflow.streaming.runtime import StreamGroup

VISIT_GAP = 30 * MINUTE

VISIT_EVENT = build_schema(
    user_id=TEXT,
    event_ts=TIMESTAMP,
    event_id=TEXT,
    session_id=TEXT,
    is_checkout=BOOLEAN,
)
VISIT = build_schema(
    user_id=TEXT,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    events=BIGINT,
    client_sessions=BIGINT,
    reached_checkout=BOOLEAN,
)
_BOUNDS = ("user_id", "visit_start", "visit_end")
_SHORT_VISIT_MAX_DURATION = 2 * HOUR


@dataclass(frozen=True)
class Visits:
    """A table with one current row per visit. A late event may extend a visit or merge two.

    Counts for long visits are computed on read rather than stored. Otherwise, every batch would
    recount the full history of a continuously active account.
    """

    lake: Lake
    gap: dt.timedelta = VISIT_GAP

    def read(self) -> DataFrame:
        long_visits = self._stored.read_partitions([None])
        return (
            self._stored.read()
            .filter(_is_short_visit())
            .union(self._with_counts(long_visits))
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of `VISIT_EVENT` rows into the stored visits."""
        with cached(batch_df):
            # A replayed batch appends duplicate events, but these do not affect distinct counts.
            self._footprints.append(batch_df)
            search_range = shift_timestamp("event_ts", -self.gap), shift_timestamp(
                "event_ts", self.gap + _SHORT_VISIT_MAX_DURATION
            )
            candidate_visits = self._stored.read_before(
                batch_id, [None, *collect_epoch_hours(batch_df, *search_range)]
            )
            with cached(
                _affected_visit_bounds(batch_df, candidate_visits, self.gap)
            ) as affected_visits:
                bounds = affected_visits.select(*_BOUNDS).distinct()
                updated_visits = [
                    self._with_counts(bounds.filter(_is_short_visit())),
                    bounds.filter(~_is_short_visit()),
                ]
                superseded_visits = affected_visits.filter(
                    F.isnotnull("stored")
                ).select("stored.*")
                self._stored.write(
                    batch_id, union_all(updated_visits), removed=superseded_visits
                )

    def _with_counts(self, visits: DataFrame) -> DataFrame:
        events = self._footprints.read_partitions(
            collect_epoch_hours(visits, "visit_start", "visit_end")
        )
        return _count_visit_events(visits.select(*_BOUNDS), events, self.gap)

    @property
    def _footprints(self) -> Table:
        return self.lake.hourly(
            "state", "footprints", VISIT_EVENT, "event_ts", sort_by=["user_id"]
        )

    @property
    def _stored(self) -> LiveTable:
        """The visits table, partitioned by end hour. The few long visits use the null partition."""
        end_hour = F.when(_is_short_visit(), time_bucket("visit_end", HOUR))
        partition_spec = [DerivedPartition("epoch_hour", BIGINT, end_hour)]
        table = self.lake.table(
            "aggregated", "visits", VISIT, partition_by=partition_spec
        )
        return self.lake.live(table, _BOUNDS)


def track_visits(
    streams: StreamGroup, activity: DataFrame, lake: Lake, gap: dt.timedelta = VISIT_GAP
) -> Visits:
    events = (
        activity.dropna(subset=["user_id", "event_ts"])
        .withColumn("is_checkout", is_type("checkout_start"))
        .select(VISIT_EVENT.names)
    )
    visits = Visits(lake, gap)
    streams.each_numbered_batch("visits", events, visits.add)
    return visits


def _is_short_visit() -> Column:
    return F.col("visit_end") <= shift_timestamp(
        "visit_start", _SHORT_VISIT_MAX_DURATION
    )


def _affected_visit_bounds(
    batch_df: DataFrame, visits: DataFrame, gap: dt.timedelta
) -> DataFrame:
    """Return the new bounds of each visit containing a batch event, with one row per source span.

    A source span is either a span of batch events or a `stored` visit that is being merged.
    """
    stored_spans = visits.join(
        batch_df.select("user_id").distinct(), "user_id", "semi"
    ).select(
        "user_id",
        F.col("visit_start").alias("start"),
        F.col("visit_end").alias("end"),
        F.struct(*VISIT.names).alias("stored"),
    )
    merged_spans = merge_spans(
        union_all([to_spans(batch_df, ["user_id"], gap), stored_spans]),
        ["user_id"],
        gap,
    )
    has_new_events = F.bool_or(F.isnull("stored")).over(
        Window.partitionBy("user_id", "merged_start")
    )
    return (
        merged_spans.withColumn("has_news", has_new_events)
        .filter("has_news")
        .withColumnsRenamed({"merged_start": "visit_start", "merged_end": "visit_end"})
        .select(*_BOUNDS, "stored")
    )


def _count_visit_events(
    bounds: DataFrame, events: DataFrame, gap: dt.timedelta
) -> DataFrame:
    """Count the events in each visit.

    A user's visits never share a `gap`-sized time bucket, so user and bucket form the join key.
    """
    time_buckets = F.sequence(
        time_bucket("visit_start", gap), time_bucket("visit_end", gap)
    )
    return (
        events.withColumn("slot", time_bucket("event_ts", gap))
        .join(bounds.withColumn("slot", F.explode(time_buckets)), ["user_id", "slot"])
        .groupBy(*_BOUNDS)
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("session_id").alias("client_sessions"),
            (F.count_if("is_checkout") > 0).alias("reached_checkout"),
        )
    )
