"""Train and run the models on a dataset folder, saving them to `output_dir` or scratch space."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailflow.models import (
    chargebacks,
    propensity,
    recommendations,
    repeat_purchase,
    unusual_orders,
    value_clusters,
)
from retailflow.sources.dataset import SNAPSHOT_DAY, Dataset
from retailflow.sources.scratch import output_folder

# By default the current month is held out, or the last full horizon for repeat purchases.
MONTH_START = SNAPSHOT_DAY.replace(day=1)
HORIZON_START = SNAPSHOT_DAY - dt.timedelta(days=repeat_purchase.HORIZON_DAYS)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = MONTH_START,
) -> DataFrame:
    """Return the purchase probability and actual outcome of each session since the cutoff."""
    dataset = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir)
    return propensity.score_sessions(
        dataset.activity(), dataset.purchases(), cutoff, folder
    )


def repeat_purchase_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = HORIZON_START,
) -> DataFrame:
    """Return each buyer's repeat purchase probability as of the cutoff, and the actual outcome."""
    dataset = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir)
    return repeat_purchase.score_buyers(
        dataset.activity(), dataset.purchases(), cutoff, folder
    )


def customer_value_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: dt.date = SNAPSHOT_DAY,
) -> DataFrame:
    """Segment buyers into four clusters by recency, frequency and monetary value (RFM)."""
    dataset = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir)
    return value_clusters.segment_customers(dataset.purchases(), today, folder)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = MONTH_START,
    groups: int = recommendations.NUM_USER_CLUSTERS,
) -> DataFrame:
    """Recommend ten products per user, excluding those they interacted with before the cutoff."""
    dataset = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir)
    return recommendations.recommend(
        dataset.activity(), dataset.purchases(), cutoff, folder, groups
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchase event for anomalies in amount, country, device and payment retries."""
    dataset = Dataset(spark, data_dir)
    return unusual_orders.score_purchases(dataset.purchases(), dataset.activity())


def fraud_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orders at or above each score threshold were later disputed as fraud."""
    disputes = Dataset(spark, data_dir).chargebacks()
    return unusual_orders.review_yield(unusual_order_scores(spark, data_dir), disputes)


def chargeback_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = MONTH_START,
) -> DataFrame:
    """Return the fraud dispute probability and outcome of each order paid since the cutoff."""
    dataset = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir)
    inputs = dataset.purchases(), dataset.activity(), dataset.chargebacks()
    return chargebacks.score_orders(*inputs, cutoff, folder)
