"""Curated daily summaries of sales, category performance and funnel metrics.

Each summary deduplicates within a day before filtering, so processing one day alone gives the same
rows as processing all days together. Values are not rounded or converted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.labels import is_paid, is_type
from retailflow.operators.dedupe import LOG_ORDER, first_per_key
from retailflow.schemas import BIGINT, DATE, DOUBLE, FUNNEL_STEPS, TEXT, build_schema

# Deduplication keys within a day. All lines of an order share the order's event ID.
EVENT_KEY = ("event_id",)
LINE_KEY = ("event_id", "product_id")

DAILY_SALES = build_schema(
    date=DATE,
    country_code=TEXT,
    payment_currency=TEXT,
    orders=BIGINT,
    gross_revenue=DOUBLE,
    total_discounts=DOUBLE,
    net_revenue=DOUBLE,
    avg_order_value=DOUBLE,
    unique_buyers=BIGINT,
    units_sold=BIGINT,
    gift_orders=BIGINT,
    processing_date=DATE,
)

CATEGORY_PERFORMANCE = build_schema(
    date=DATE,
    category=TEXT,
    subcategory=TEXT,
    revenue=DOUBLE,
    units_sold=BIGINT,
    orders_with_category=BIGINT,
    avg_discount_pct=DOUBLE,
    unique_buyers=BIGINT,
    processing_date=DATE,
)

FUNNEL_METRICS = build_schema(
    date=DATE,
    event_type=TEXT,
    country_code=TEXT,
    device_type=TEXT,
    channel=TEXT,
    event_count=BIGINT,
    sessions=BIGINT,
    users=BIGINT,
    avg_session_sec=DOUBLE,
    bounces=BIGINT,
    bounce_rate=DOUBLE,
    processing_date=DATE,
)


def deduplicate_per_day(
    df: DataFrame, keys: Sequence[str] = EVENT_KEY, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the first row per key and day, dropping rows with a null `date`."""
    return first_per_key(df.filter(F.col("date").isNotNull()), [*keys, "date"], order)


def aggregate_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by day, country and currency, without filtering or deduplicating.

    An order's total is already net of its discount, so gross and net revenue are equal.
    """
    return (
        purchases.groupBy("date", "country_code", "payment_currency")
        .agg(
            F.count("order_id").alias("orders"),
            money.total("order_total").alias("gross_revenue"),
            money.total("discount_amount").alias("total_discounts"),
            money.mean("order_total").alias("avg_order_value"),
            F.count_distinct("user_id").alias("unique_buyers"),
            F.sum("item_count").alias("units_sold"),
            F.count_if("is_gift").alias("gift_orders"),
        )
        .withColumns(
            {"net_revenue": F.col("gross_revenue"), "processing_date": F.col("date")}
        )
        .select(DAILY_SALES.names)
    )


def daily_sales(purchases: DataFrame, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Aggregate paid purchases by day, country and currency.

    Duplicates are resolved by keeping the first row when sorted by `order`.
    """
    return aggregate_sales(
        deduplicate_per_day(purchases, order=order).filter(is_paid())
    )


def category_performance(lines: DataFrame) -> DataFrame:
    """Aggregate paid order lines by day, category and subcategory."""
    return (
        deduplicate_per_day(lines, LINE_KEY, [*LOG_ORDER, "line_index"])
        .filter(is_paid())
        .groupBy("date", "category", "subcategory")
        .agg(
            money.total("item_revenue").alias("revenue"),
            F.sum("quantity").alias("units_sold"),
            F.count_distinct("order_id").alias("orders_with_category"),
            money.mean("discount_pct").alias("avg_discount_pct"),
            F.count_distinct("user_id").alias("unique_buyers"),
        )
        .withColumn("processing_date", F.col("date"))
    )


def funnel_metrics(activity: DataFrame) -> DataFrame:
    """Aggregate funnel events by day, step, country, device and channel.

    `bounce_rate` divides bounced events by sessions, so it can exceed 1.
    """
    return (
        deduplicate_per_day(activity)
        .filter(is_type(*FUNNEL_STEPS))
        .groupBy("date", "event_type", "country_code", "device_type", "channel")
        .agg(
            F.count("event_id").alias("event_count"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.avg("session_duration_sec").alias("avg_session_sec"),
            F.count_if("is_bounce").alias("bounces"),
        )
        .withColumns(
            {
                "bounce_rate": F.try_divide("bounces", "sessions"),
                "processing_date": F.col("date"),
            }
        )
    )
