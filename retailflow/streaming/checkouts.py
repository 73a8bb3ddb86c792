"""Track which checkouts are followed by a payment within 30 minutes.

A stream-stream outer join can only emit an unpaid checkout once a watermark rules out its payment,
and it builds every checkout-purchase pair in a session. Instead, both signal types are stored in
an hourly partitioned table, and each batch recomputes the checkouts that it could have affected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import MINUTE, shift_timestamp, time_bucket
from retailflow.functions.labels import is_paid, is_type
from retailflow.operators.joins import salted_join, union_all
from retailflow.operators.spans import merge_spans, to_spans
from retailflow.operators.timeline import Timeline, following, running_sum
from retailflow.period import collect_epoch_hours
from retailflow.schemas import BIGINT, BOOLEAN, TIMESTAMP, TEXT, build_schema
from retailflow.sources.lake import Lake
from retailflow.sources.live_table import LiveTable
from retailflow.sources.scratch import cached
from retailflow.streaming.runtime import StreamGroup

PAYMENT_WINDOW = 30 * MINUTE

# A signal is a payment if it has an order ID, and a checkout otherwise.
SIGNAL = build_schema(session_id=TEXT, event_ts=TIMESTAMP, order_id=TEXT)
OUTCOME = build_schema(
    session_id=TEXT,
    checkout_ts=TIMESTAMP,
    orders=BIGINT,
    first_paid_ts=TIMESTAMP,
    abandoned=BOOLEAN,
)

# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_COVER_STARTS, _CHECKOUT, _PAYMENT, _COVER_ENDS = range(4)


def checkout_signals(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    checkouts_df = activity.filter(is_type("checkout_start")).select(
        "session_id", "event_ts"
    )
    payments_df = purchases.filter(is_paid() & F.isnotnull("order_id")).select(
        SIGNAL.names
    )
    return union_all([checkouts_df, payments_df]).dropna(
        subset=["session_id", "event_ts"]
    )


def checkout_outcomes(signals_df: DataFrame) -> DataFrame:
    """Count the orders paid within each distinct checkout's window, without a range join.

    An order matches the checkouts in the 30 minutes before any of its payments. A sweep line over
    each session adds one where an order's window starts and subtracts one where it ends.
    """
    signals_df = signals_df.distinct()
    is_payment = F.isnotnull("order_id")
    events_df = signals_df.withColumn(
        "stage", F.when(is_payment, _PAYMENT).otherwise(_CHECKOUT)
    )
    timeline = Timeline(
        ["session_id"], ["event_ts", "stage"], time_bucket("event_ts", MINUTE)
    )
    annotated_df = timeline.annotate(
        union_all(
            [
                events_df.drop("order_id"),
                _payment_window_boundaries(signals_df.filter(is_payment)),
            ]
        ),
        covering=running_sum("change"),
        next_payment=following(F.when(F.col("stage") == _PAYMENT, F.col("event_ts"))),
    )
    order_count = F.coalesce("covering", F.lit(0))
    return annotated_df.filter(F.col("stage") == _CHECKOUT).select(
        "session_id",
        F.col("event_ts").alias("checkout_ts"),
        order_count.alias("orders"),
        F.when(order_count > 0, F.col("next_payment")).alias("first_paid_ts"),
        (order_count == 0).alias("abandoned"),
    )


def checkout_table(lake: Lake) -> LiveTable:
    base = lake.hourly("aggregated", "checkouts", OUTCOME, "checkout_ts")
    return lake.live(base, ["session_id", "checkout_ts"])


def track_checkouts(
    streams: StreamGroup, activity: DataFrame, purchases: DataFrame, lake: Lake
) -> LiveTable:
    """Maintain one current row per checkout, handling out-of-order and arbitrarily late events."""
    history = lake.hourly("state", "checkout_signals", SIGNAL, "event_ts")
    outcomes = checkout_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as signals_df:
            # A replayed batch appends its signals twice, but `checkout_outcomes` deduplicates them.
            history.append(signals_df)
            hours = collect_epoch_hours(
                signals_df, shift_timestamp("event_ts", -PAYMENT_WINDOW), "event_ts"
            )
            history_df = history.read_partitions(
                {*hours, *(hour + 1 for hour in hours)}
            )
            sessions_df = signals_df.select("session_id").distinct()
            updates_df = checkout_outcomes(
                salted_join(history_df, sessions_df, "session_id", ["event_ts"], "semi")
            )
            outcomes.write(batch_id, updates_df.filter(outcomes.base.falls_in(hours)))

    streams.each_numbered_batch(
        "checkouts", checkout_signals(activity, purchases), process_batch
    )
    return outcomes


def _payment_window_boundaries(payments_df: DataFrame) -> DataFrame:
    """Return start and end events for each order's payment windows, merging those that overlap."""

    def build_boundary(ts: Column, stage: int, delta: int) -> Column:
        return F.struct(
            ts.alias("event_ts"),
            F.lit(stage).alias("stage"),
            F.lit(delta).alias("change"),
        )

    order_key = ["session_id", "order_id"]
    spans_df = merge_spans(
        to_spans(payments_df, order_key, PAYMENT_WINDOW), order_key, PAYMENT_WINDOW
    )
    boundaries = F.array(
        build_boundary(
            shift_timestamp("merged_start", -PAYMENT_WINDOW), _COVER_STARTS, 1
        ),
        build_boundary(F.col("merged_end"), _COVER_ENDS, -1),
    )
    windows_df = spans_df.filter(F.col("start") == F.col("merged_start"))
    return windows_df.select("session_id", F.inline(boundaries))
