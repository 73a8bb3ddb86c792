"""Reports over deduplicated data: the daily summaries (curated or warehouse) and the order fact."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.columns import descending_order
from retailflow.functions.labels import is_paid
from retailflow.functions.money import Amount
from retailflow.period import Period
from retailflow.warehouse.model import RATIO_TYPE


def revenue_growth(daily_sales: DataFrame, today: dt.date, days: int = 7) -> DataFrame:
    """Return daily revenue and its growth over the previous day that had sales."""
    daily_totals = (
        daily_sales.filter(Period.trailing(today, days).contains())
        .groupBy("date")
        .agg(
            _round_to_cents("gross_revenue").sum().packed().alias("revenue"),
            F.sum("orders").alias("orders"),
        )
    )
    revenue = Amount.unpacked("revenue")
    # An unpartitioned window is safe here: there is only one row per day.
    prev_revenue = revenue.map(lambda col: F.lag(col).over(Window.orderBy("date")))
    return daily_totals.select(
        "date",
        revenue.value().alias("daily_revenue"),
        F.col("orders").alias("daily_orders"),
        prev_revenue.value().alias("prev_day_revenue"),
        money.percent(revenue - prev_revenue, prev_revenue).alias("revenue_growth_pct"),
    ).orderBy("date")


def month_to_date(daily_sales: DataFrame, today: dt.date) -> DataFrame:
    """Return one row comparing month-to-date revenue with the previous month's.

    The baseline is the full previous month, so growth is negative early in the month.
    """
    this_month = Period.month_of(today)
    last_month = Period.month_before(today)

    def sum_for_month(month: Period, value: Column) -> Column:
        return F.sum(F.when(month.contains(), value))

    revenue = _round_to_cents("gross_revenue").map(partial(sum_for_month, this_month))
    prev_revenue = _round_to_cents("gross_revenue").map(
        partial(sum_for_month, last_month)
    )
    return daily_sales.filter(Period(last_month.first, this_month.last).contains()).agg(
        revenue.value().alias("mtd_revenue"),
        sum_for_month(this_month, F.col("orders")).alias("mtd_orders"),
        prev_revenue.value().alias("prev_month_revenue"),
        money.percent(revenue - prev_revenue, prev_revenue).alias("mom_growth_pct"),
    )


def category_shares(
    category_performance: DataFrame, today: dt.date, days: int = 30
) -> DataFrame:
    """Return each category's revenue and share of total revenue.

    The discount is a simple average of the summary's daily averages, not weighted by line count.
    """
    daily_discount = F.col("avg_discount_pct").try_cast(RATIO_TYPE)
    category_totals = (
        category_performance.filter(Period.trailing(today, days).contains())
        .groupBy("category")
        .agg(
            _round_to_cents("revenue").sum().packed().alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
            money.mean_percent(daily_discount, 1).alias("avg_discount_pct"),
        )
    )
    revenue = Amount.unpacked("revenue")
    # An unpartitioned window is safe here: there is only one row per category.
    total_revenue = revenue.map(lambda col: F.sum(col).over(Window.partitionBy()))
    return category_totals.select(
        "category",
        revenue.value().alias("category_revenue"),
        "units_sold",
        money.percent(revenue, total_revenue).alias("revenue_share_pct"),
        "avg_discount_pct",
    ).orderBy(descending_order("category_revenue", "category"))


def top_customers(
    orders: DataFrame, users: DataFrame, today: dt.date, **options
) -> DataFrame:
    """Return the `top_spenders` from the order fact, enriched with user dimension attributes."""
    spenders = top_spenders(orders, today, **options)
    return with_profiles(spenders, filter_to_top_spenders(spenders, users))


def top_spenders(
    orders: DataFrame, today: dt.date, days: int = 90, count: int = 100
) -> DataFrame:
    first_order_date = F.min("order_date")
    last_order_date = F.max("order_date")
    return (
        orders.filter(is_paid() & Period.trailing(today, days).contains("order_date"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            money.total("order_total").alias("total_spend"),
            money.mean("order_total").alias("avg_order_value"),
            first_order_date.alias("first_order_date"),
            last_order_date.alias("last_order_date"),
            F.datediff(last_order_date, first_order_date).alias(
                "customer_lifespan_days"
            ),
        )
        .orderBy(descending_order("total_spend", "user_id"))
        .limit(count)
    )


def filter_to_top_spenders(spenders: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `df` to the top spenders, using a broadcast semi join to avoid a shuffle."""
    return df.join(F.broadcast(spenders.select("user_id")), "user_id", "semi")


def with_profiles(spenders: DataFrame, users: DataFrame) -> DataFrame:
    profile_cols = ["user_id", "user_segment", "country_code"]
    enriched = spenders.join(users.select(profile_cols), "user_id", "left")
    sort_order = descending_order("total_spend", "user_id")
    return enriched.select(*profile_cols, *spenders.columns[1:]).orderBy(sort_order)


def _round_to_cents(amount_col: str) -> Amount:
    return Amount.of(F.round(amount_col, 2))
