"""Predict which paid orders will be disputed as fraud, using past chargebacks as labels.

The features are the anomaly scores from `unusual_orders`; the model learns a weight for each.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import utc_date
from retailflow.functions.labels import is_paid
from retailflow.models.classifier import Classifier
from retailflow.models.unusual_orders import (
    ANOMALY_SCORE_COLUMNS,
    fraud_disputes,
    score_purchases,
)
from retailflow.operators.joins import union_all
from retailflow.session import run_concurrently
from retailflow.sources.scratch import materialized

# Banks open a dispute at most this many days after the payment.
DISPUTE_DAYS = 60

# Fraud is rare, so the default regularization would suppress most of the signal.
CHARGEBACK = Classifier(
    "chargeback", (*ANOMALY_SCORE_COLUMNS, "log_exposure"), "is_fraud", penalty=0.002
)


@materialized("paid-orders")
def paid_orders(
    purchases: DataFrame, activity: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Return one row per paid `order_id` with `paid_at`, log1p of its max scores and `is_fraud`."""
    paid_events = score_purchases(purchases, activity).filter(is_paid())
    return (
        union_all(
            [
                paid_events.select("order_id", "event_ts", *ANOMALY_SCORE_COLUMNS),
                fraud_disputes(chargebacks),
            ]
        )
        .groupBy("order_id")
        .agg(
            F.min("event_ts").alias("paid_at"),
            *(F.log1p(F.max(name)).alias(name) for name in ANOMALY_SCORE_COLUMNS),
            (F.count("reason") > 0).alias("is_fraud"),
        )
        .dropna(subset=["order_id", "paid_at"])
    )


def training_orders(
    purchases: DataFrame, activity: DataFrame, chargebacks: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Build the training set: `paid_orders` from only the events and disputes before the cutoff.

    Labels are right-censored: a recent order may just not have been disputed yet. `log_exposure`,
    the log of the elapsed fraction of the dispute window, lets the model account for this.
    """

    def filter_before_cutoff(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.filter(utc_date(timestamp_col) < F.lit(cutoff))

    events = (filter_before_cutoff(df, "event_ts") for df in (purchases, activity))
    orders = paid_orders(*events, filter_before_cutoff(chargebacks, "opened_at"))
    exposure = F.datediff(F.lit(cutoff), utc_date("paid_at")) / DISPUTE_DAYS
    return orders.withColumn("log_exposure", F.log(F.least(exposure, F.lit(1.0))))


def score_orders(
    purchases: DataFrame,
    activity: DataFrame,
    chargebacks: DataFrame,
    cutoff: dt.date,
    folder: str,
) -> DataFrame:
    """Predict the probability of an eventual fraud dispute for orders paid on or after the cutoff.

    Each order is compared with all of its buyer's other activity to date. Disputes opened on or
    after the cutoff never affect a score; they only populate `is_fraud` for evaluation.
    """
    train_df, orders = run_concurrently(
        purchases.sparkSession,
        lambda: training_orders(purchases, activity, chargebacks, cutoff),
        lambda: paid_orders(purchases, activity, chargebacks),
    )
    test_df = orders.filter(utc_date("paid_at") >= F.lit(cutoff)).withColumn(
        "log_exposure", F.lit(0.0)
    )
    return CHARGEBACK.train_and_score(
        train_df, test_df, ["order_id", "paid_at", "is_fraud"], folder
    )
