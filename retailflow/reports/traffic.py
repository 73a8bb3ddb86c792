"""Traffic reports computed directly from processed activity events, without deduplication."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.columns import descending_order
from retailflow.functions.labels import is_type
from retailflow.period import Period
from retailflow.schemas import FUNNEL_STEPS
from retailflow.sources.dataset import EventTables

# Funnel output columns: session counts per step and conversion rates between consecutive steps.
STEP_COLUMNS = ("page_views", "product_views", "add_to_cart", "checkout_start")
RATE_COLUMNS = ("page_to_pdp_pct", "pdp_to_cart_pct", "cart_to_checkout_pct")


def funnel(events: EventTables, today: dt.date, days: int = 7) -> DataFrame:
    """Return daily sessions per funnel step, with step-to-step conversion rates.

    Steps are counted independently, so a rate can exceed 100%. A step with no events is null.
    """
    sessions_per_step = (
        events.activity(Period.trailing(today, days))
        .filter(is_type(*FUNNEL_STEPS))
        .groupBy("date", "event_type")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    counts = [
        F.max(F.when(is_type(step), F.col("sessions"))).alias(name)
        for step, name in zip(FUNNEL_STEPS, STEP_COLUMNS)
    ]
    rates = {
        name: money.percent(to_step, from_step)
        for name, from_step, to_step in zip(
            RATE_COLUMNS, STEP_COLUMNS, STEP_COLUMNS[1:]
        )
    }
    return (
        sessions_per_step.groupBy("date")
        .agg(*counts)
        .withColumns(rates)
        .orderBy(F.desc("date"))
    )


def hourly(events: EventTables, today: dt.date, days: int = 2) -> DataFrame:
    """Return hourly events, sessions, users and mean session minutes by event type, latest first."""
    duration_sec = F.col("session_duration_sec")
    return (
        events.activity(Period.trailing(today, days))
        .groupBy("date", "hour", "event_type")
        .agg(
            F.count("event_id").alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            money.quotient(F.sum(duration_sec), F.count(duration_sec) * 60, 2).alias(
                "avg_session_min"
            ),
        )
        .orderBy(
            F.desc("date"), F.desc("hour"), *descending_order("events", "event_type")
        )
    )


def variants(events: EventTables, today: dt.date, days: int = 14) -> DataFrame:
    """Return reach and add-to-cart events per 100 sessions for each A/B test variant."""
    session_count = F.count_distinct("session_id")
    add_to_cart_count = F.count_if(is_type("add_to_cart"))
    return (
        events.activity(Period.trailing(today, days))
        .filter(F.col("ab_test_variant").isNotNull())
        .groupBy("ab_test_variant")
        .agg(
            session_count.alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            add_to_cart_count.alias("add_to_cart_events"),
            money.percent(add_to_cart_count, session_count).alias(
                "add_to_cart_rate_pct"
            ),
        )
        .orderBy(descending_order("add_to_cart_rate_pct", "ab_test_variant"))
    )


def channels(events: EventTables, today: dt.date, days: int = 14) -> DataFrame:
    """Return session counts, high-value rate and bounce rate per channel.

    A session is attributed to every channel that appears in its events.
    """
    session_count = F.count("*")
    high_value_count = F.count_if("high_value")
    bounce_count = F.count_if("bounced")
    return (
        events.activity(Period.trailing(today, days))
        .filter(F.col("session_id").isNotNull())
        .groupBy("channel", "session_id")
        .agg(
            F.bool_or("is_high_value_session").alias("high_value"),
            F.bool_or("is_bounce").alias("bounced"),
        )
        .groupBy("channel")
        .agg(
            session_count.alias("sessions"),
            high_value_count.alias("high_value_sessions"),
            bounce_count.alias("bounced_sessions"),
            money.percent(high_value_count, session_count).alias("high_value_pct"),
            money.percent(bounce_count, session_count).alias("bounce_pct"),
        )
        .orderBy(descending_order("sessions", "channel"))
    )
