"""Entry points for running each report against a dataset directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import summaries
from retailflow.period import Period
from retailflow.reports import finance, sales, traffic
from retailflow.sources.dataset import SNAPSHOT_DAY, Dataset
from retailflow.warehouse import dimensions, facts
from retailflow.warehouse.model import null_oversized_strings


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return daily paid orders, revenue and buyers by country and currency for the last 30 days."""
    return sales.revenue_trend(Dataset(spark, data_dir), today)


def top_products(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return this month's top 10 products by revenue."""
    return sales.top_products(Dataset(spark, data_dir), today)


def city_revenue(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return this month's top 50 cities by revenue."""
    return sales.top_cities(Dataset(spark, data_dir), today)


def payment_method_breakdown(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the last 7 days' attempts, failure rate and revenue by payment method and currency."""
    return sales.payment_methods(Dataset(spark, data_dir), today)


def coupon_effectiveness(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return discounts and revenue per frequently used coupon for the last 30 days."""
    return sales.coupons(Dataset(spark, data_dir), today)


def order_size_mix(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each currency's revenue by order size bucket for the last 30 days."""
    return sales.order_sizes(Dataset(spark, data_dir), today)


def customer_segment_summary(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return buyers and revenue by current user segment for the last 30 days."""
    dataset = Dataset(spark, data_dir)
    return sales.segments(
        dataset, dimensions.current_users(dataset.accounts(), dataset.activity()), today
    )


def device_channel_revenue(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return revenue by device and channel for the last 14 days.

    Each purchase is counted once per checkout in its session.
    """
    return sales.device_channels(Dataset(spark, data_dir), today)


def device_channel_revenue_once(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return revenue by device and channel for the last 14 days, counting each purchase once."""
    return sales.device_channels_once(Dataset(spark, data_dir), today)


def conversion_funnel(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return daily sessions per funnel step and conversion rates for the last 7 days."""
    return traffic.funnel(Dataset(spark, data_dir), today)


def hourly_traffic(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return traffic by hour and event type for the last 2 days."""
    return traffic.hourly(Dataset(spark, data_dir), today)


def ab_test_results(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return reach and add-to-cart rate per A/B test variant for the last 14 days."""
    return traffic.variants(Dataset(spark, data_dir), today)


def channel_engagement(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return sessions, high-value rate and bounce rate per traffic channel for the last 14 days."""
    return traffic.channels(Dataset(spark, data_dir), today)


def daily_revenue_growth(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY, days: int = 7
) -> DataFrame:
    """Return deduplicated daily revenue and day-over-day growth for the trailing period."""
    purchases = Dataset(spark, data_dir).purchases(Period.trailing(today, days))
    return finance.revenue_growth(summaries.daily_sales(purchases), today, days)


def month_to_date_revenue(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Compare deduplicated month-to-date revenue with the previous month's."""
    purchases = Dataset(spark, data_dir).purchases(
        Period(Period.month_before(today).first)
    )
    return finance.month_to_date(summaries.daily_sales(purchases), today)


def category_contribution(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY, days: int = 30
) -> DataFrame:
    """Return each category's share of deduplicated revenue for the trailing period."""
    order_items = Dataset(spark, data_dir).order_items(Period.trailing(today, days))
    return finance.category_shares(
        summaries.category_performance(order_items), today, days
    )


def top_customers(
    spark: SparkSession, data_dir: str, today: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the top 100 customers by spend for the last 90 days, matching the warehouse report."""
    dataset = Dataset(spark, data_dir)
    orders = facts.order_facts(facts.storable_orders(dataset.purchases()))
    spenders = finance.top_spenders(orders, today)
    user_sources = (
        finance.filter_to_top_spenders(spenders, df)
        for df in (dataset.accounts(), null_oversized_strings(dataset.activity()))
    )
    return finance.with_profiles(spenders, dimensions.current_users(*user_sources))
