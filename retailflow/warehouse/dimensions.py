"""Build and merge the product, user and date dimensions, and the user segment history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import HOUR, date_key, time_bucket
from retailflow.operators.dedupe import LOG_ORDER, first_per_key, latest_per_key
from retailflow.operators.joins import union_all
from retailflow.operators.timeline import Timeline, following, preceding, running_sum
from retailflow.schemas import USER_ACCOUNT
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Table
from retailflow.warehouse import merge
from retailflow.warehouse.model import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_USER,
    PRICE_TYPE,
    null_oversized_strings,
)

USER_ATTRIBUTES = ("user_segment", "account_age_days", "country_code", "city")
PRODUCT_ATTRIBUTES = (
    "product_name",
    "category",
    "subcategory",
    "brand",
    "sku",
    "base_price",
)


def current_users(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each user's attributes from their latest event, or from `accounts` if there is none."""
    # Account rows have no log position, so even events with an invalid timestamp take precedence.
    user_records = union_all([activity, accounts]).filter(F.col("user_id").isNotNull())
    return latest_per_key(user_records, ["user_id"]).select(USER_ACCOUNT.names)


def merge_users(table: Table, activity: DataFrame) -> DataFrame:
    """Upsert each user's latest attributes into the user dimension and return the merge plan."""
    valid_df = null_oversized_strings(activity).filter(F.col("user_id").isNotNull())
    latest_df = DIM_USER.fit(latest_per_key(valid_df, ["user_id"]))
    return _apply_upsert(
        table, _plan_upsert(table, latest_df, "user_id", USER_ATTRIBUTES), "user_id"
    )


def merge_products(table: Table, lines: DataFrame) -> DataFrame:
    """Upsert each product's latest order line into the dimension and return the merge plan."""
    valid_df = null_oversized_strings(lines).dropna(
        subset=["product_id", "product_name"]
    )
    latest_df = (
        DIM_PRODUCT.with_origin(latest_per_key(valid_df, ["product_id"], "line_index"))
        .withColumn("base_price", F.col("unit_price").try_cast(PRICE_TYPE))
        .select("product_id", *PRODUCT_ATTRIBUTES, "origin")
    )

    def build_audit_timestamp(actions: list[str], timestamp_col: str) -> Column:
        should_refresh = F.col("action").isin(actions)
        return F.when(should_refresh, F.current_timestamp()).otherwise(
            F.col(f"stored.{timestamp_col}")
        )

    audit_cols = {
        "created_at": build_audit_timestamp([merge.INSERTED], "created_at"),
        "updated_at": build_audit_timestamp(
            [merge.INSERTED, merge.UPDATED], "updated_at"
        ),
    }
    plan = _plan_upsert(table, latest_df, "product_id", PRODUCT_ATTRIBUTES)
    return _apply_upsert(table, plan.withColumns(audit_cols), "product_id")


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest `date`. Uses ISO weeks (Monday = 1)."""
    day = F.col("full_date")
    date_range = df.agg(F.sequence(F.min("date"), F.max("date")).alias("days"))
    calendar_df = date_range.select(F.explode("days").alias("full_date")).withColumns(
        {
            "date_key": date_key(day),
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "week_of_year": F.weekofyear(day),
            "day_of_month": F.dayofmonth(day),
            "day_of_week": F.weekday(day) + 1,
            "day_name": F.date_format(day, "EEEE"),
            "is_weekend": F.weekday(day) >= 5,
        }
    )
    return DIM_DATE.fit(calendar_df)


def segment_history(activity: DataFrame) -> DataFrame:
    """Build each user's segment history as a slowly changing dimension (SCD Type 2).

    If a user has several events with the same timestamp, the highest log position breaks the tie.
    """
    segment_events = first_per_key(
        activity.dropna(subset=["user_id", "user_segment", "event_ts"]),
        ["event_ts", "user_id"],
        [F.desc(name) for name in LOG_ORDER],
    ).select("user_id", "user_segment", F.col("event_ts").alias("valid_from"))
    timeline = Timeline(
        ["user_id"], ["valid_from"], slice_by=time_bucket("valid_from", HOUR)
    )
    segment_changes = (
        timeline.annotate(segment_events, segment_before=preceding("user_segment"))
        .filter(~F.col("user_segment").eqNullSafe(F.col("segment_before")))
        .drop("segment_before")
    )
    segment_versions = timeline.annotate(
        materialize(segment_changes, "segment-changes"),
        version=running_sum(F.lit(1)),
        valid_to=following("valid_from"),
    )
    return segment_versions.select(
        "user_id",
        F.col("version").cast("int"),
        "user_segment",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _plan_upsert(
    table: Table, latest_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    return merge.plan_merge(
        table,
        latest_df,
        key,
        merge.is_newer(["origin"]) & merge.any_column_changed(attributes),
    )


def _apply_upsert(table: Table, plan: DataFrame, key: str) -> DataFrame:
    """Upsert newer events even if no attribute changed, so late arrivals cannot override them."""
    plan = materialize(plan, "dimension-merge")
    table.upsert(plan.filter(merge.is_newer(["origin"])), [key])
    return plan
