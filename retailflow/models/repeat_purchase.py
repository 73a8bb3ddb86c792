"""Predict which past buyers will purchase again soon. A low score indicates churn risk."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import utc_date
from retailflow.functions.labels import is_paid
from retailflow.models.classifier import Classifier
from retailflow.operators.dedupe import distinct_events
from retailflow.operators.joins import union_all
from retailflow.sources.scratch import materialize

HORIZON_DAYS = 30

# A day's weight decays exponentially, reaching 1/e after this many days. Decayed counts are
# comparable between the training and scoring cutoffs, whereas raw counts grow with the history.
_DECAY_DAYS = 21

REPEAT_PURCHASE = Classifier(
    "repeat_purchase",
    (
        "log_days_since_purchase",
        "log_days_since_visit",
        "buying_habit",
        "visiting_habit",
    ),
    "bought_again",
)


def user_days(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per user and active day, with that day's count of paid `purchases`."""
    has_user = F.isnotnull("user_id")
    visits = distinct_events(activity, ["user_id"], has_user)
    paid_events = distinct_events(
        purchases, ["user_id", "payment_status"], has_user & is_paid()
    )
    return (
        union_all([visits, paid_events])
        .groupBy("user_id", utc_date("event_ts").alias("date"))
        .agg(F.count_if(is_paid()).alias("purchases"))
    )


def buyer_features(daily_activity: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build each buyer's pre-cutoff features and the `bought_again` label for the horizon."""
    age_days = F.datediff(F.lit(cutoff), "date")
    purchases = F.col("purchases")
    is_before_cutoff = age_days > 0
    has_purchase = purchases > 0
    decay_weight = F.when(is_before_cutoff, F.exp(-age_days / _DECAY_DAYS))

    def days_since(condition: Column) -> Column:
        return F.min(F.when(is_before_cutoff & condition, age_days))

    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.sum(F.when(is_before_cutoff, purchases)).alias("prior_purchases"),
            days_since(has_purchase).alias("days_since_last"),
            F.bool_or(has_purchase & age_days.between(1 - HORIZON_DAYS, 0)).alias(
                "bought_again"
            ),
            F.log(days_since(has_purchase)).alias("log_days_since_purchase"),
            F.log(days_since(F.lit(True))).alias("log_days_since_visit"),
            F.log1p(F.sum(decay_weight * purchases)).alias("buying_habit"),
            F.log1p(F.sum(decay_weight)).alias("visiting_habit"),
        )
        .filter(F.col("prior_purchases") > 0)
    )


def score_buyers(
    activity: DataFrame, purchases: DataFrame, cutoff: dt.date, folder: str
) -> DataFrame:
    """Score every user who made a purchase before the cutoff date.

    The model is trained on features from one horizon earlier, so all training labels are known by
    the cutoff. Data on or after the cutoff never affects a score.
    """
    daily_activity = materialize(user_days(activity, purchases), "user-days")
    train_df = buyer_features(daily_activity, cutoff - dt.timedelta(days=HORIZON_DAYS))
    output_cols = ["user_id", "prior_purchases", "days_since_last", "bought_again"]
    return REPEAT_PURCHASE.train_and_score(
        train_df, buyer_features(daily_activity, cutoff), output_cols, folder
    )
