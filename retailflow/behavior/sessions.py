"""Session summaries, funnels, search conversion and attribution over deduplicated events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.clock import (
    DAY,
    MINUTE,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from retailflow.functions.labels import is_paid, is_type
from retailflow.operators.dedupe import EVENT_ORDER, LOG_ORDER, distinct_events
from retailflow.operators.joins import salted_join, union_all
from retailflow.operators.timeline import Timeline, preceding
from retailflow.schemas import FUNNEL_STEPS
from retailflow.sources.scratch import materialize

# Output columns of the ordered funnel: one per funnel step, plus the final payment step.
STAGE_COLUMNS = (
    "viewed_page",
    "viewed_product",
    "added_to_cart",
    "started_checkout",
    "paid",
)

ATTRIBUTION_WINDOW = 7 * DAY

# Limits how much of one session's or user's history a single task has to sort.
_TIME_BUCKET_WIDTH = 10 * MINUTE


def session_summaries(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per session with its entry channel, last user id, activity and revenue."""
    columns = [
        "session_id",
        "user_id",
        "event_type",
        "channel",
        "is_high_value_session",
    ]
    sort_key = F.struct(*EVENT_ORDER)
    sessions = (
        distinct_events(activity, columns, _has_session())
        .groupBy("session_id")
        .agg(
            F.max_by("user_id", sort_key).alias("user_id"),
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            F.min_by("channel", sort_key).alias("channel"),
            F.count("*").alias("events"),
            F.count_if(is_type("add_to_cart")).alias("cart_adds"),
            (F.count_if("is_high_value_session") > 0).alias("is_high_value"),
        )
    )
    payments = (
        distinct_events(
            purchases, ["session_id", "order_id", "order_total"], _paid_in_session()
        )
        .groupBy("session_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money.total("order_total").alias("revenue"),
        )
    )
    return sessions.join(payments, "session_id", "left").fillna(
        0, ["orders", "revenue"]
    )


def ordered_funnel(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count the sessions that reached each funnel step in order, by date of first page view.

    Events with equal timestamps count as in order, and other events may occur between steps.
    """
    step = F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("event_type")).cast("int")
    browse_events = distinct_events(
        activity.withColumn("step", step),
        ["session_id", "step"],
        _has_session() & (step > 0),
    )
    payments = distinct_events(purchases, ["session_id"], _paid_in_session())
    steps = union_all(
        [browse_events, payments.withColumn("step", F.lit(len(STAGE_COLUMNS)))]
    )
    stage_counts = [
        F.count_if(F.col("reached") >= step_number).alias(name)
        for step_number, name in enumerate(STAGE_COLUMNS, start=1)
    ]
    return (
        _compute_funnel_progress(steps, len(STAGE_COLUMNS))
        .dropna(subset="entered_at")
        .groupBy(utc_date("entered_at").alias("date"))
        .agg(*stage_counts)
    )


def _compute_funnel_progress(steps: DataFrame, step_count: int) -> DataFrame:
    """Return each session's first step 1 timestamp and the highest step `reached` in order.

    Each time bucket is pre-aggregated to one row per step, where `needs` is the prerequisite step
    from earlier buckets. Only these few rows are collected and folded, never all session events.
    """
    step, prerequisite = F.col("step"), F.col("needs")
    steps = steps.withColumns(
        {"slice": time_bucket("event_ts", _TIME_BUCKET_WIDTH), "needs": step - 1}
    )

    # An event that follows the previous step in the same bucket inherits that step's prerequisite.
    bucket_window = Window.partitionBy("session_id", "slice").orderBy(
        "event_ts", "step"
    )
    for step_number in range(2, step_count + 1):
        inherited = F.min(F.when(step == step_number - 1, prerequisite)).over(
            bucket_window
        )
        steps = steps.withColumn(
            "needs", F.coalesce(F.when(step == step_number, inherited), prerequisite)
        )

    def advance_funnel(acc: Column, candidate: Column) -> Column:
        return F.greatest(acc, F.when(acc >= candidate["needs"], candidate["step"]))

    # Evaluate a bucket's steps in descending order, so each depends only on earlier buckets.
    candidates = F.collect_list(
        F.struct("slice", (-step).alias("highest_first"), "step", "needs")
    )
    return (
        steps.groupBy("session_id", "slice", "step")
        .agg(F.min(prerequisite).alias("needs"), F.min("event_ts").alias("event_ts"))
        .groupBy("session_id")
        .agg(
            F.min(F.when(step == 1, F.col("event_ts"))).alias("entered_at"),
            F.aggregate(F.sort_array(candidates), F.lit(0), advance_funnel).alias(
                "reached"
            ),
        )
    )


def search_conversion(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count searches, sessions, and sessions that later added to cart or paid, per search term.

    Terms are normalized by lowercasing and collapsing whitespace.
    """
    term = F.trim(F.regexp_replace(F.lower("search_query"), r"[ \t\r\n]+", " "))
    is_search = is_type("search")
    is_cart_add = is_type("add_to_cart")
    events = distinct_events(
        activity, ["session_id", "event_type", "search_query"], is_search | is_cart_add
    ).select(
        "session_id",
        "event_ts",
        F.when(is_search, term).alias("term"),
        is_cart_add.alias("carted"),
    )
    events = materialize(events, "searches")
    searches = (
        events.filter(F.col("term") != "")
        .groupBy("term", "session_id")
        .agg(F.count("*").alias("searches"), F.min("event_ts").alias("first_search"))
    )
    cart_adds = events.filter("carted").select(
        "session_id", F.col("event_ts").alias("last_cart")
    )
    payments = distinct_events(purchases, ["session_id"], _paid_in_session())
    conversions = (
        union_all(
            [
                cart_adds,
                payments.select("session_id", F.col("event_ts").alias("last_paid")),
            ]
        )
        .groupBy("session_id")
        .agg(
            F.max("last_cart").alias("last_cart"), F.max("last_paid").alias("last_paid")
        )
    )
    return (
        salted_join(searches, conversions, "session_id", ["term"], "left")
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("session_id").alias("sessions"),
            F.count_if(F.col("last_cart") >= F.col("first_search")).alias(
                "cart_sessions"
            ),
            F.count_if(F.col("last_paid") >= F.col("first_search")).alias(
                "paid_sessions"
            ),
        )
    )


def last_touch_attribution(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Attribute each paid purchase to the channel of the user's last referral in the prior 7 days.

    Unmatched purchases are `direct`. This is an as-of join: touches and purchases are unioned and
    ordered by time per user, which avoids joining each purchase to all of that user's events.
    """
    is_touch = F.isnotnull("user_id") & F.isnotnull("referrer")
    touches = distinct_events(activity, ["user_id", "channel"], is_touch)
    payments = distinct_events(
        purchases, ["order_id", "user_id", "order_total"], is_paid()
    )
    # Only touches have a channel. They sort before a purchase with the same timestamp.
    events = union_all([touches, payments]).withColumn(
        "is_purchase", F.isnull("channel")
    )
    sort_columns = ["event_ts", "is_purchase", *LOG_ORDER]
    touch = F.when(~F.col("is_purchase"), F.struct("event_id", "event_ts", "channel"))
    is_in_window = F.col("touch.event_ts") >= shift_timestamp(
        "event_ts", -ATTRIBUTION_WINDOW
    )
    return (
        Timeline(["user_id"], sort_columns, time_bucket("event_ts", _TIME_BUCKET_WIDTH))
        .annotate(events, touch=preceding(touch))
        .filter("is_purchase")
        .withColumn("touch", F.when(is_in_window, F.col("touch")))
        .select(
            "event_id",
            "order_id",
            "user_id",
            "order_total",
            F.col("touch.event_id").alias("touch_event_id"),
            F.col("touch.event_ts").alias("touch_ts"),
            F.coalesce("touch.channel", F.lit("direct")).alias("channel"),
        )
    )


def _has_session() -> Column:
    return F.isnotnull("session_id")


def _paid_in_session() -> Column:
    return is_paid() & _has_session()
