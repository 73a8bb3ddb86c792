"""Sales reports computed directly from processed events.

These reports use the freshest data available and count duplicate events as delivered.
Amounts in different currencies are summed without conversion unless a report groups by currency.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.columns import descending_order
from retailflow.functions.labels import has_failed, is_paid, is_type
from retailflow.functions.money import Amount
from retailflow.operators.dedupe import distinct_events, latest_per_key
from retailflow.operators.joins import salted_join
from retailflow.period import Period
from retailflow.sources.dataset import EventTables

COUPON_MIN_ORDERS = 6


def revenue_trend(events: EventTables, today: dt.date, days: int = 30) -> DataFrame:
    """Return paid orders, revenue and buyers by day, country and currency, latest day first."""
    market_cols = ["country_code", "payment_currency"]
    return (
        events.purchases(Period.trailing(today, days))
        .filter(is_paid())
        .groupBy("date", *market_cols)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money.total("order_total", 2).alias("gross_revenue"),
            money.mean("order_total", 2).alias("avg_order_value"),
            F.count_distinct("user_id").alias("unique_buyers"),
            F.sum("item_count").alias("units_sold"),
        )
        .orderBy(F.desc("date"), *descending_order("gross_revenue", *market_cols))
    )


def top_products(events: EventTables, today: dt.date, count: int = 10) -> DataFrame:
    """Return this month's top products by revenue. A renamed product gets one row per name."""
    product_cols = ["product_id", "product_name", "category", "brand"]
    return (
        events.order_items(Period.month_of(today))
        .filter(is_paid())
        .groupBy(*product_cols)
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            money.total("item_revenue", 2).alias("total_revenue"),
            money.mean("unit_price", 2).alias("avg_unit_price"),
            money.mean_percent("discount_pct", 1).alias("avg_discount_pct"),
        )
        .orderBy(descending_order("total_revenue", *product_cols))
        .limit(count)
    )


def top_cities(events: EventTables, today: dt.date, count: int = 50) -> DataFrame:
    """Return this month's top cities by revenue, distinguishing same-named cities by country."""
    location_cols = ["country", "country_code", "city"]
    return (
        events.purchases(Period.month_of(today))
        .filter(is_paid())
        .groupBy(*location_cols)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money.total("order_total", 2).alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
            money.mean("order_total", 2).alias("avg_order_value"),
        )
        .orderBy(descending_order("revenue", *location_cols))
        .limit(count)
    )


def payment_methods(events: EventTables, today: dt.date, days: int = 7) -> DataFrame:
    """Return attempts, failures and paid revenue by payment method and currency."""
    payment_cols = ["payment_method", "payment_currency"]
    order_count = F.count("order_id")
    failed_count = F.count_if(has_failed())
    paid_amount = F.when(is_paid(), F.col("order_total")).otherwise(0.0)
    return (
        events.purchases(Period.trailing(today, days))
        .groupBy(*payment_cols)
        .agg(
            order_count.alias("total_orders"),
            F.count_if(is_paid()).alias("successful"),
            failed_count.alias("failed"),
            money.percent(failed_count, order_count).alias("failure_rate_pct"),
            money.total(paid_amount, 2).alias("gross_revenue"),
        )
        .orderBy(descending_order("gross_revenue", *payment_cols))
    )


def coupons(events: EventTables, today: dt.date, days: int = 30) -> DataFrame:
    """Return discounts and revenue per coupon with at least `COUPON_MIN_ORDERS` paid orders."""
    return (
        events.purchases(Period.trailing(today, days))
        .filter(is_paid() & F.col("coupon_code").isNotNull())
        .groupBy("coupon_code")
        .agg(
            F.count_distinct("order_id").alias("orders_used"),
            money.mean("discount_amount", 2).alias("avg_discount"),
            money.mean_percent("effective_discount_pct", 1).alias("avg_discount_pct"),
            money.total("order_total", 2).alias("total_revenue_after_discount"),
            money.total("subtotal", 2).alias("total_pre_discount_revenue"),
        )
        .filter(F.col("orders_used") >= COUPON_MIN_ORDERS)
        .orderBy(descending_order("total_revenue_after_discount", "coupon_code"))
    )


def order_sizes(events: EventTables, today: dt.date, days: int = 30) -> DataFrame:
    """Return paid orders, revenue and revenue share by order size bucket within each currency.

    This shows how much of a market's revenue is concentrated in a few very large orders.
    """
    size_totals = (
        events.purchases(Period.trailing(today, days))
        .filter(is_paid())
        .groupBy("payment_currency", "order_size")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            Amount.of("order_total").sum().packed().alias("amount"),
            money.mean_percent("effective_discount_pct", 1).alias("avg_discount_pct"),
        )
    )
    amount = Amount.unpacked("amount")
    # Window partitions stay small: each has one row per size bucket.
    currency_total = amount.map(
        lambda col: F.sum(col).over(Window.partitionBy("payment_currency"))
    )
    return size_totals.select(
        "payment_currency",
        "order_size",
        "orders",
        amount.value(2).alias("revenue"),
        money.percent(amount, currency_total).alias("revenue_share_pct"),
        "avg_discount_pct",
    ).orderBy(
        F.asc_nulls_last("payment_currency"), *descending_order("revenue", "order_size")
    )


def segments(
    events: EventTables, users: DataFrame, today: dt.date, days: int = 30
) -> DataFrame:
    """Return buyers, client-reported lifetime metrics and revenue per `user_segment` in `users`.

    Averages are over purchases, not buyers. Purchases are pre-aggregated by buyer, so the join
    has one row per user on each side.
    """
    buyer_totals = (
        events.purchases(Period.trailing(today, days))
        .filter(is_paid())
        .groupBy("user_id")
        .agg(
            F.sum("customer_order_count").alias("order_sum"),
            F.count("customer_order_count").alias("order_claims"),
            Amount.of("customer_total_spend").sum().packed().alias("spend_sum"),
            F.count(money.finite_or_null("customer_total_spend")).alias("spend_claims"),
            Amount.of("order_total").sum().packed().alias("revenue"),
        )
    )
    spend = Amount.unpacked("spend_sum").sum()
    revenue = Amount.unpacked("revenue").sum()
    return (
        buyer_totals.join(users.select("user_id", "user_segment"), "user_id", "left")
        .groupBy("user_segment")
        .agg(
            F.count("user_id").alias("user_count"),
            money.quotient(F.sum("order_sum"), F.sum("order_claims"), 1).alias(
                "avg_orders"
            ),
            money.quotient(spend, F.sum("spend_claims"), 2).alias("avg_ltv"),
            revenue.value(2).alias("segment_revenue"),
        )
        .orderBy(descending_order("segment_revenue", "user_segment"))
    )


def device_channels(events: EventTables, today: dt.date, days: int = 14) -> DataFrame:
    """Return revenue by purchase device and checkout channel, counted once per session checkout.

    Use `device_channels_once` to count each purchase only once. To avoid join fan-out, checkouts
    are pre-aggregated by session and channel, and each purchase is weighted by the checkout count.
    """
    has_session = F.col("session_id").isNotNull()
    checkout_counts = (
        events.activity()
        .filter(is_type("checkout_start") & has_session)
        .groupBy("session_id", "channel")
        .agg(F.count("*").alias("checkouts"))
    )
    amount = Amount.of("order_total")
    weight = F.col("checkouts")
    paid_orders = (
        events.purchases(Period.trailing(today, days))
        .filter(is_paid() & has_session)
        .groupBy("session_id", "order_id", "device_type")
        .agg(
            amount.sum().packed().alias("paid"), F.count(amount.exact).alias("amounts")
        )
    )
    revenue = Amount.unpacked("paid").map(lambda col: F.sum(col * weight))
    weighted_count = F.sum(F.col("amounts") * weight)
    return (
        salted_join(paid_orders, checkout_counts, "session_id", spread_by=["order_id"])
        .groupBy("device_type", "channel")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            revenue.value(2).alias("revenue"),
            money.quotient(revenue, weighted_count, 2).alias("avg_order_value"),
        )
        .orderBy(descending_order("revenue", "device_type", "channel"))
    )


def device_channels_once(
    events: EventTables, today: dt.date, days: int = 14
) -> DataFrame:
    """Return deduplicated revenue by purchase device and the session's latest checkout channel."""
    has_session = F.col("session_id").isNotNull()
    checkouts = distinct_events(
        events.activity(),
        ["session_id", "channel"],
        is_type("checkout_start") & has_session,
    )
    latest_checkouts = latest_per_key(checkouts, ["session_id"]).select(
        "session_id", "channel"
    )
    paid_purchases = distinct_events(
        events.purchases(),
        ["session_id", "order_id", "device_type", "order_total"],
        is_paid() & has_session & Period.trailing(today, days).contains(),
    )
    return (
        salted_join(
            paid_purchases, latest_checkouts, "session_id", spread_by=["event_id"]
        )
        .groupBy("device_type", "channel")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money.total("order_total", 2).alias("revenue"),
            money.mean("order_total", 2).alias("avg_order_value"),
        )
        .orderBy(descending_order("revenue", "device_type", "channel"))
    )
