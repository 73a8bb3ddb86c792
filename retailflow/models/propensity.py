"""Predict whether a session ends in a paid order, using only features known at its first event."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import HOUR, time_bucket, utc_date
from retailflow.functions.labels import is_paid
from retailflow.models.classifier import Classifier
from retailflow.operators.dedupe import (
    EVENT_ORDER,
    LOG_ORDER,
    distinct_events,
    first_per_key,
)
from retailflow.operators.joins import union_all
from retailflow.operators.timeline import Timeline, running_sum
from retailflow.sources.scratch import materialize

# `is_bounce` is excluded: clients set it after the fact, so it would leak the label.
_ARRIVAL_FEATURES = (
    "user_segment",
    "anonymous",
    "channel",
    "device_type",
    "ab_test_variant",
)
_HISTORY_FEATURES = (
    "log_earlier_sessions",
    "log_earlier_purchases",
    "log_purchase_rate",
)

PROPENSITY = Classifier(
    "purchase_propensity", _ARRIVAL_FEATURES + _HISTORY_FEATURES, "purchased"
)

# Smooth each user's purchase rate with a prior of one purchase in four sessions.
_PRIOR_PURCHASES, _PRIOR_SESSIONS = 1, 4


def session_features(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build one row per session with first-event features, prior user history and `purchased`."""
    id_cols = ["session_id", "user_id"]
    events = distinct_events(
        activity, [*id_cols, *_ARRIVAL_FEATURES], F.isnotnull("session_id")
    )
    session_starts = first_per_key(events, ["session_id"], EVENT_ORDER).withColumn(
        "is_paid", F.lit(False)
    )
    paid_events = distinct_events(purchases, id_cols, is_paid()).withColumn(
        "is_paid", F.lit(True)
    )
    timeline_events = materialize(
        union_all([session_starts, paid_events]).drop("event_id"), "session-starts"
    )

    # Events without a user have no history. History excludes purchases at the exact session start.
    has_user = F.isnotnull("user_id")
    is_purchase = F.col("is_paid")
    sort_cols = ["event_ts", "is_paid", *LOG_ORDER]
    with_history = Timeline(
        ["user_id"], sort_cols, time_bucket("event_ts", HOUR)
    ).annotate(
        timeline_events,
        sessions=running_sum((has_user & ~is_purchase).cast("int")),
        purchases=running_sum((has_user & is_purchase).cast("int")),
    )
    earlier_sessions = F.greatest(F.col("sessions") - 1, F.lit(0))
    earlier_purchases = F.col("purchases")
    purchase_rate = (earlier_purchases + _PRIOR_PURCHASES) / (
        earlier_sessions + _PRIOR_SESSIONS
    )
    converted_sessions = (
        timeline_events.filter(is_purchase)
        .select("session_id", is_purchase.alias("purchased"))
        .distinct()
    )
    return (
        with_history.filter(~is_purchase)
        .join(converted_sessions, "session_id", "left")
        .select(
            "session_id",
            F.col("event_ts").alias("started_at"),
            F.isnotnull("purchased").alias("purchased"),
            *_ARRIVAL_FEATURES,
            F.log1p(earlier_sessions).alias("log_earlier_sessions"),
            F.log1p(earlier_purchases).alias("log_earlier_purchases"),
            F.log(purchase_rate).alias("log_purchase_rate"),
        )
    )


def score_sessions(
    activity: DataFrame, purchases: DataFrame, cutoff: dt.date, folder: str
) -> DataFrame:
    """Train on sessions that started before the cutoff date and score the rest."""
    sessions = materialize(session_features(activity, purchases), "session-features")
    is_before_cutoff = utc_date("started_at") < cutoff
    output_cols = ["session_id", "started_at", "purchased"]
    train_df = sessions.filter(is_before_cutoff)
    test_df = sessions.filter(~is_before_cutoff)
    return PROPENSITY.train_and_score(train_df, test_df, output_cols, folder)
