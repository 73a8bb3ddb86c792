"""Behavior analytics queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from retailflow.behavior import audience, products, sessions, statistics
from retailflow.sources.dataset import Dataset
from retailflow.sources.scratch import output_folder
from retailflow.sources.tables import WriteDistribution, store


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's entry channel, activity and revenue."""
    dataset = Dataset(spark, data_dir)
    return sessions.session_summaries(dataset.activity(), dataset.purchases())


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day that reached each funnel step in order, from page view to payment."""
    dataset = Dataset(spark, data_dir)
    return sessions.ordered_funnel(dataset.activity(), dataset.purchases())


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per term and the sessions that subsequently added to cart or paid."""
    dataset = Dataset(spark, data_dir)
    return sessions.search_conversion(dataset.activity(), dataset.purchases())


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each paid purchase to its last-touch marketing channel."""
    dataset = Dataset(spark, data_dir)
    return sessions.last_touch_attribution(dataset.activity(), dataset.purchases())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products left in a cart and not purchased within a day, with their list price."""
    dataset = Dataset(spark, data_dir)
    return products.abandoned_products(
        dataset.activity(), dataset.purchases(), dataset.products()
    )


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count view, add-to-cart and purchase sessions for each product."""
    dataset = Dataset(spark, data_dir)
    activity = dataset.landed_activity()
    order_items = dataset.order_items()
    return products.conversion_by_product(activity, order_items, dataset.products())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in paid orders, with their confidence and lift."""
    return products.product_affinities(Dataset(spark, data_dir).order_items())


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between product pages."""
    return products.navigation_rank(Dataset(spark, data_dir).activity())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and new users for each day."""
    return audience.active_users(Dataset(spark, data_dir).activity())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of first-time buyers."""
    return audience.weekly_retention(Dataset(spark, data_dir).purchases())


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily audience sketches and roll them up into daily, weekly and monthly estimates."""
    sketches = audience.daily_audience_sketches(Dataset(spark, data_dir).activity())
    path = f"{output_folder(spark, output_dir)}/audience_sketches"
    stored = store(
        sketches, path, partition_by=["date"], spread=WriteDistribution.ONE_FILE
    )
    return audience.audience_by_period(stored)


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each guest id and account to a canonical identity."""
    dataset = Dataset(spark, data_dir)
    return audience.identities(dataset.landed_activity(), dataset.landed_purchases())


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each variant's add-to-cart rate differs significantly from the control's."""
    return statistics.cart_rate_test(Dataset(spark, data_dir).landed_activity())


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month and currency."""
    return statistics.order_value_percentiles(Dataset(spark, data_dir).purchases())
