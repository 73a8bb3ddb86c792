"""Streaming sales, funnel and payment metrics per event-time window.

Exact distinct counts require every ID in a window for as long as it accepts events, which by
default is indefinitely. `ExactWindows` therefore stores events in a table partitioned by hour and
recomputes the windows affected by each micro-batch. Fixed-size aggregates and windows closed by a
watermark use Spark's state store instead.
"""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import money, sketches
from retailflow.functions.clock import duration_micros, utc_date
from retailflow.functions.labels import has_failed, is_paid
from retailflow.functions.money import Amount
from retailflow.operators.dedupe import LOG_ORDER
from retailflow.period import Period, collect_distinct_days
from retailflow.sources.lake import Lake
from retailflow.sources.scratch import cached
from retailflow.sources.tables import Table
from retailflow.streaming.runtime import StreamGroup

SALES_WINDOW = "5 minutes"
SALES_GROUPS = ("country_code", "payment_currency")
SALES_LATENESS = "5 minutes"

FUNNEL_WINDOW = "10 minutes"
FUNNEL_GROUPS = ("event_type", "country_code", "device_type")
# 2^12 registers: a few kilobytes per group, and a standard error of 1.6%.
FUNNEL_SKETCH_BITS = 12

ALERT_WINDOW = "30 minutes"
ALERT_SLIDE = "5 minutes"
ALERT_MIN_ATTEMPTS = 5
ALERT_FAILURE_RATE = 0.2

# Exceeds the gap between the earliest parseable timestamp and the Unix epoch.
_TWO_THOUSAND_YEARS_IN_MICROS = 2000 * 366 * 86_400 * 10**6


@dataclass(frozen=True)
class ExactWindows:
    """An exact aggregation of `measures` per window and group.

    `counts` is the filter applied to processed rows; `inputs` lists the columns the measures read.
    """

    name: str
    length: str
    groups: Sequence[str]
    inputs: Sequence[str]
    measures: Callable[[], Mapping[str, Column]]
    counts: Callable[[], Column] = lambda: F.lit(True)

    def of_length(self, length: str) -> Self:
        return dataclasses.replace(self, length=length)

    def compute(self, events: DataFrame) -> DataFrame:
        """Aggregate a batch by window, deduplicating broker records ingested more than once."""
        return self._totals(self.entries(events))

    def track(
        self,
        streams: StreamGroup,
        events: DataFrame,
        lake: Lake,
        lateness: str | None = None,
    ) -> Table:
        """Continuously upsert window aggregates from a stream into the table.

        If `lateness` is set, a window is final once another window starts that long after its end.
        """
        table = self._table(lake, events)

        def upsert_batch(batch: DataFrame) -> None:
            table.recover()
            with cached(
                _filter_open_windows(batch, table, lateness) if lateness else batch
            ) as entries:
                table.upsert(
                    self.recount(entries, lake), ["window_start", *self.groups]
                )

        streams.each_batch(self.name, self.entries(events), upsert_batch)
        return table

    def restore(self, events: DataFrame, lake: Lake, period: Period) -> Table:
        """Overwrite a period's days from processed rows, to backfill beyond broker retention."""
        table = self._table(lake, events)
        entries = self.entries(events)
        entries = entries.filter(period.contains(utc_date("window_start")))
        history = self._history(lake, entries)
        if history.exists():
            # The streaming job needs these events to recompute their window after a late arrival.
            history.append(entries)
        table.replace(
            self._totals(entries),
            collect_distinct_days(table.read_stored().filter(period.contains())),
        )
        return table

    def recount(self, entries: DataFrame, lake: Lake) -> DataFrame:
        """Append `entries` to the history table and return new aggregates for the affected groups.

        Only the affected hourly partitions are read. A replayed batch is stored twice but is
        deduplicated before aggregation.
        """
        history = self._history(lake, entries)
        history.append(entries)
        group_key = F.struct("window_start", *self.groups)
        affected_keys = entries.select(group_key.alias("touched")).distinct()
        pruned_history = history.read_partitions(history.partitions_of(entries))
        return self._totals(
            pruned_history.join(affected_keys, group_key == F.col("touched"), "semi")
        )

    def entries(self, events: DataFrame) -> DataFrame:
        """Filter events by `counts`, assign windows and select only the required columns."""
        windowed_df = assign_windows(events.filter(self.counts()), self.length, None)
        return windowed_df.select(
            *_window_bounds(), *self.groups, *self.inputs, *LOG_ORDER
        )

    def _totals(self, entries: DataFrame) -> DataFrame:
        grouped = entries.distinct().groupBy("window_start", "window_end", *self.groups)
        return grouped.agg(
            *(measure.alias(name) for name, measure in self.measures().items())
        )

    def _table(self, lake: Lake, events: DataFrame) -> Table:
        return lake.aggregated(self.name, self.compute(events).schema)

    def _history(self, lake: Lake, entries: DataFrame) -> Table:
        return lake.hourly(
            "state", f"{self.name}_events", entries.schema, "window_start"
        )


# Paid orders, revenue, items and distinct buyers per window, country and currency.
SALES = ExactWindows(
    "sales",
    SALES_WINDOW,
    SALES_GROUPS,
    inputs=("order_id", "order_total", "item_count", "user_id"),
    measures=lambda: {
        "order_count": F.count("order_id"),
        "total_revenue": money.total("order_total"),
        "avg_order_value": money.mean("order_total"),
        "items_sold": F.sum("item_count"),
        "unique_buyers": F.count_distinct("user_id"),
    },
    counts=is_paid,
)

# Events, distinct sessions and users, and bounces per window, type, country and device.
FUNNEL = ExactWindows(
    "funnel",
    FUNNEL_WINDOW,
    FUNNEL_GROUPS,
    inputs=("event_id", "session_id", "user_id", "session_duration_sec", "is_bounce"),
    measures=lambda: {
        "event_count": F.count("event_id"),
        "unique_sessions": F.count_distinct("session_id"),
        "unique_users": F.count_distinct("user_id"),
        "avg_session_sec": F.avg("session_duration_sec"),
        "bounce_count": F.count_if("is_bounce"),
    },
)


def estimated_funnel_windows(
    activity: DataFrame, length: str = FUNNEL_WINDOW, lateness: str | None = None
) -> DataFrame:
    """Aggregate funnel windows, estimating sessions and users with fixed-size HLL sketches."""

    def approx_distinct(id_col: str) -> Column:
        return F.hll_sketch_estimate(sketches.id_sketch(id_col, FUNNEL_SKETCH_BITS))

    return _aggregate_per_window(
        assign_windows(activity, length, lateness),
        FUNNEL_GROUPS,
        {
            "event_count": F.count("event_id"),
            "unique_sessions": approx_distinct("session_id"),
            "unique_users": approx_distinct("user_id"),
        },
    )


def payment_failure_windows(
    purchases: DataFrame, lateness: str | None = None
) -> DataFrame:
    """Compute each payment method's failure rate over sliding windows and flag likely outages."""
    attempt_count = F.count("*")
    failure_count = F.count_if(has_failed())
    failure_rate = failure_count / attempt_count
    return _aggregate_per_window(
        assign_windows(
            purchases.dropna(subset="order_id"), ALERT_WINDOW, lateness, ALERT_SLIDE
        ),
        ["payment_method"],
        {
            "attempts": attempt_count,
            "failed": failure_count,
            "failure_rate": failure_rate,
            "is_alert": (attempt_count >= ALERT_MIN_ATTEMPTS)
            & (failure_rate >= ALERT_FAILURE_RATE),
        },
    )


def track_estimated_funnel(
    streams: StreamGroup, activity: DataFrame, lake: Lake, **options
) -> Table:
    totals = estimated_funnel_windows(activity, **options)
    return _track_window_totals(
        streams, lake, "estimated_funnel", totals, FUNNEL_GROUPS
    )


def track_payment_failures(
    streams: StreamGroup, purchases: DataFrame, lake: Lake, **options
) -> Table:
    totals = payment_failure_windows(purchases, **options)
    return _track_window_totals(
        streams, lake, "payment_failures", totals, ["payment_method"]
    )


def append_closed_sales(
    streams: StreamGroup,
    purchases: DataFrame,
    lake: Lake,
    length: str = SALES_WINDOW,
    lateness: str = SALES_LATENESS,
) -> Table:
    """Append each sales window once, when paid-order event time passes its end by `lateness`.

    Output rows are immutable, and the state store holds one row per buyer per open window. Late
    events for closed windows are dropped, and the job logs a warning.
    """
    # Spark's initial watermark is the Unix epoch. Shift all timestamps by a whole number of windows
    # so that pre-1970 events are not dropped as late.
    window_micros = duration_micros(length)
    offset_micros = (
        F.ceil(_TWO_THOUSAND_YEARS_IN_MICROS / window_micros) * window_micros
    )

    def shift_timestamp(timestamp_col: str, micros: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(timestamp_col) + micros)

    paid_orders = purchases.filter(is_paid()).withColumn(
        "event_ts", shift_timestamp("event_ts", offset_micros)
    )
    buyer_totals = (
        assign_windows(paid_orders, length, lateness)
        .groupBy("window", *SALES_GROUPS, "user_id")
        .agg(
            F.count("order_id").alias("orders"),
            Amount.of("order_total").sum().packed().alias("revenue"),
            F.count(money.finite_or_null("order_total")).alias("amounts"),
            F.sum("item_count").alias("items"),
        )
    )
    revenue = Amount.unpacked("revenue").sum()
    measures = {
        "order_count": F.sum("orders"),
        "total_revenue": revenue.value(),
        "avg_order_value": money.average(revenue, F.sum("amounts")),
        "items_sold": F.sum("items"),
        "unique_buyers": F.count("user_id"),
    }
    totals = _aggregate_per_window(buyer_totals, SALES_GROUPS, measures).withColumns(
        {
            bound: shift_timestamp(bound, -offset_micros)
            for bound in ("window_start", "window_end")
        }
    )
    table = lake.aggregated("closed_sales", totals.schema)
    streams.append("closed_sales", totals, table)
    return table


def assign_windows(
    events: DataFrame, length: str, lateness: str | None, slide: str | None = None
) -> DataFrame:
    """Replace `event_ts` with its `window`, dropping events with a null timestamp.

    Downstream, an event is considered late only if its entire window has closed.
    """
    valid_df = events.filter(F.col("event_ts").isNotNull())
    if lateness:
        valid_df = valid_df.withWatermark("event_ts", lateness)
    return valid_df.select("*", F.window("event_ts", length, slide)).drop("event_ts")


def _filter_open_windows(entries: DataFrame, table: Table, lateness: str) -> DataFrame:
    (max_start_micros,) = table.read().agg(F.unix_micros(F.max("window_start"))).first()
    is_closed = F.unix_micros("window_end") + duration_micros(lateness) <= F.lit(
        max_start_micros
    )
    return entries.filter(~is_closed.eqNullSafe(True))


def _track_window_totals(
    streams: StreamGroup,
    lake: Lake,
    name: str,
    totals: DataFrame,
    group_cols: Sequence[str],
) -> Table:
    table = lake.aggregated(name, totals.schema)
    streams.upsert(name, totals, table, ["window_start", *group_cols])
    return table


def _window_bounds() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def _aggregate_per_window(
    windowed_df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    totals = windowed_df.groupBy("window", *group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.select(*_window_bounds(), *group_cols, *measures)
