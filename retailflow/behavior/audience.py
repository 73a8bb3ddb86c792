"""Audience analytics: active users, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.labels import is_paid
from retailflow.functions.sketches import id_sketch
from retailflow.operators.graph import connected_components
from retailflow.operators.joins import salted_join, union_all
from retailflow.sources.scratch import materialize

# Rolling window length, in days, for each active-user metric.
ACTIVE_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14


def active_users(activity: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day, 30-day and new user counts for every day in the event date range.

    A user contributes +1 on each active day and -1 when that day leaves the rolling window or on
    their next active day, whichever comes first. Running sums of these deltas avoid exploding each
    user across 30 days. Every window partition contains at most one row per calendar day.
    """
    day = F.col("date")
    date_window = Window.orderBy("date")
    last_active_day = F.max(F.when(F.isnotnull("new_users"), day)).over(
        Window.partitionBy()
    )
    running_totals = _daily_audience_deltas(activity).select(
        day.alias("since"),
        F.least(F.date_sub(F.lead(day).over(date_window), 1), last_active_day).alias(
            "until"
        ),
        *(F.sum(metric).over(date_window).alias(metric) for metric in ACTIVE_DAYS),
        "new_users",
    )
    new_users = F.coalesce(F.when(day == F.col("since"), F.col("new_users")), F.lit(0))
    return (
        running_totals.filter(F.col("since") <= F.col("until"))
        .withColumn("date", F.explode(F.sequence("since", "until")))
        .select(
            "date",
            *ACTIVE_DAYS,
            new_users.alias("new_users"),
            F.try_divide("daily_users", "monthly_users").alias("stickiness"),
        )
    )


def _daily_audience_deltas(activity: DataFrame) -> DataFrame:
    """Compute the daily delta of each metric. `new_users` is null on days without events."""
    day, users = F.col("date"), F.col("users")
    user_window = Window.partitionBy("user_id").orderBy("date")
    activity_intervals = (
        activity.select("user_id", "date")
        .dropna()
        .distinct()
        .withColumns(
            {
                "next_day": F.lead(day).over(user_window),
                "before": F.lag(day).over(user_window),
            }
        )
        .groupBy("date", "next_day")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.isnull("before")).alias("new_users"),
        )
    )

    def build_delta(date: Column, metric: str, delta: Column) -> Column:
        return F.struct(
            date.alias("date"), F.lit(metric).alias("count"), delta.alias("change")
        )

    deltas = [build_delta(day, "new_users", F.col("new_users"))]
    for metric, window_days in ACTIVE_DAYS.items():
        expiry_date = F.least("next_day", F.date_add(day, window_days))
        deltas += [
            build_delta(day, metric, users),
            build_delta(expiry_date, metric, -users),
        ]
    by_day = activity_intervals.select(F.inline(F.array(*deltas))).groupBy("date")
    return by_day.pivot("count", [*ACTIVE_DAYS, "new_users"]).sum("change")


def weekly_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts based on first paid order. Weeks start on Monday."""
    orders = (
        purchases.filter(is_paid())
        .dropna(subset=["user_id", "date"])
        .select("user_id", "order_id", F.trunc("date", "week").alias("week"))
    )
    orders = materialize(orders.distinct(), "paid-weeks")
    cohorts = orders.groupBy("user_id").agg(
        F.min("week").alias("cohort_week"), F.count("*").alias("order_weeks")
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    weekly_counts = (
        salted_join(orders, cohorts, "user_id", ["order_id"], counted_in="order_weeks")
        .groupBy("cohort_week", weeks_since)
        .agg(
            F.count_distinct("user_id").alias("active_buyers"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    # All members buy in week 0, so the max is the cohort size. The window has one row per week.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_week"))
    return weekly_counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        "orders",
        (F.col("active_buyers") / cohort_size).alias("retention"),
    )


def daily_audience_sketches(activity: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of `users` and `sessions` per day and country."""
    return (
        activity.filter(F.isnotnull("date"))
        .groupBy("date", "country_code")
        .agg(
            id_sketch("user_id", AUDIENCE_SKETCH_BITS).alias("users"),
            id_sketch("session_id", AUDIENCE_SKETCH_BITS).alias("sessions"),
        )
    )


def audience_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate users and sessions per country by day, week and month."""

    def build_period(grain: str, start: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    def estimate_distinct(column_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column_name)).alias(column_name)

    periods = F.array(
        build_period("day", F.col("date")),
        build_period("week", F.trunc("date", "week")),
        build_period("month", F.trunc("date", "month")),
    )
    return (
        daily_sketches.select("*", F.inline(periods))
        .groupBy("grain", "period_start", "country_code")
        .agg(estimate_distinct("users"), estimate_distinct("sessions"))
    )


def identities(*event_tables: DataFrame) -> DataFrame:
    """Map each user id to the minimum id and size of its connected component of shared sessions.

    Each user is linked to the session's minimum user id rather than to every other user, so a
    session with n users produces n edges.
    """
    user_sessions = union_all(df.select("user_id", "session_id") for df in event_tables)
    user_sessions = materialize(
        user_sessions.dropna(subset="user_id").distinct(), "user-sessions"
    )
    with_session = user_sessions.dropna(subset="session_id")
    shared_sessions = (
        with_session.groupBy("session_id")
        .agg(F.min("user_id").alias("b"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = salted_join(
        with_session, shared_sessions, "session_id", ["user_id"], counted_in="users"
    )
    components = connected_components(edges.withColumnRenamed("user_id", "a"))
    linked_users = materialize(components, "linked-users")
    groups = linked_users.groupBy("component").agg(
        F.min("node").alias("identity_id"), F.count("*").alias("identity_size")
    )
    members = salted_join(
        linked_users, groups, "component", ["node"], counted_in="identity_size"
    )
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(members.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("identity_id", "user_id").alias("identity_id"),
            F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
        )
    )
