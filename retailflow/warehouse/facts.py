"""Build the order, line item and activity fact tables from processed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.clock import date_key
from retailflow.functions.columns import first_match
from retailflow.operators.dedupe import (
    first_per_key,
    latest_per_key,
    resolve_duplicates,
)
from retailflow.operators.enrich import order_lines
from retailflow.schemas import TIMESTAMP, TEXT, build_schema
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Table, by_day_of
from retailflow.warehouse import merge, model

# The ID columns required to load a row into each fact table.
ORDER_IDS = model.FACT_ORDERS.not_null
ACTIVITY_IDS = model.FACT_USER_ACTIVITY.not_null

ORDER_STATE = build_schema(
    order_id=TEXT,
    event_id=TEXT,
    user_id=TEXT,
    event_ts=TIMESTAMP,
    payment_status=TEXT,
    order_total=model.ORDER_AMOUNT_TYPE,
)

# Low bits of a line item's hashed surrogate key that are reserved for resolving collisions.
_COLLISION_BITS = 12


def rejected(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return rows with null or oversized IDs, unchanged except for an added `reason` column."""
    rejection_rules: list[tuple[Column, str]] = []
    for name in ids:
        rejection_rules.append((F.col(name).isNull(), f"{name} is missing"))
        rejection_rules.append(
            (F.length(name) > model.TEXT_WIDTHS[name], f"{name} is too long")
        )
    return rows.withColumn("reason", first_match(rejection_rules)).filter(
        F.col("reason").isNotNull()
    )


def current_orders(purchases: DataFrame) -> DataFrame:
    """Return the latest event for each order, which holds its payment outcome."""
    return latest_per_key(purchases.dropna(subset=ORDER_IDS), ["order_id"])


def storable_orders(purchases: DataFrame) -> DataFrame:
    """Return `current_orders` after nulling strings that exceed the warehouse column widths."""
    valid_df = model.null_oversized_strings(purchases).dropna(subset=ORDER_IDS)
    return resolve_duplicates(valid_df, "order_id", current_orders)


def non_null_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into line items, skipping null elements of `items`."""
    return order_lines(orders.withColumn("items", F.array_compact("items")))


def deduplicate_lines_by_product(lines: DataFrame) -> DataFrame:
    """Keep the first line per order and product. Expects lines from `current_orders`."""
    return first_per_key(lines, ["order_id", "product_id"], ["line_index"])


def order_facts(orders: DataFrame) -> DataFrame:
    """Convert `current_orders` to order fact rows."""
    return model.FACT_ORDERS.fit(
        _with_date_columns(orders).withColumn("created_at", F.current_timestamp())
    )


def line_facts(orders: DataFrame, existing_lines: DataFrame | None = None) -> DataFrame:
    """Convert `current_orders` to line item fact rows, avoiding keys used in `existing_lines`.

    Surrogate keys are derived from order and product, so they are stable across loads. A plain
    64-bit hash would collide at billions of lines; numbering the collisions keeps keys unique.
    """
    hash_slot = F.shiftrightunsigned(
        F.xxhash64("order_id", "product_id"), _COLLISION_BITS + 1
    )
    lines = deduplicate_lines_by_product(
        model.null_oversized_strings(non_null_lines(orders), only=["product_id"])
    )
    lines = lines.withColumn("slot", hash_slot)
    base_key = F.shiftleft("slot", _COLLISION_BITS)
    if existing_lines is not None:
        lines = lines.join(
            _max_surrogate_keys(existing_lines, lines.select("slot")), "slot", "left"
        )
        base_key = F.coalesce("last_taken", base_key)
    collision_rank = F.row_number().over(
        Window.partitionBy("slot").orderBy("order_id", "product_id")
    )
    keyed_lines = lines.withColumn("item_surrogate_key", base_key + collision_rank)
    return model.FACT_ORDER_ITEMS.fit(_with_date_columns(keyed_lines))


def activity_facts(activity: DataFrame) -> DataFrame:
    """Build activity fact rows from the first occurrence of each event with a valid ID."""

    def deduplicate_events(df: DataFrame) -> DataFrame:
        # Ranking shuffles each day across all tasks. Rebalance to avoid one file per task per day.
        return first_per_key(df, ACTIVITY_IDS).hint("rebalance", "date")

    valid_df = model.null_oversized_strings(activity).dropna(subset=ACTIVITY_IDS)
    events = resolve_duplicates(valid_df, "event_id", deduplicate_events)
    return model.FACT_USER_ACTIVITY.fit(events.withColumn("date_key", date_key("date")))


def order_states(purchases: DataFrame) -> DataFrame:
    """Return each order's latest state, including the event time that later merges compare."""
    order_total = F.col("order_total").try_cast(model.ORDER_AMOUNT_TYPE)
    return (
        current_orders(purchases)
        .withColumn("order_total", order_total)
        .select(ORDER_STATE.names)
    )


def order_state_table(spark: SparkSession, root: str) -> Table:
    return Table(
        spark,
        f"{root}/order_states",
        ORDER_STATE,
        [by_day_of("event_ts")],
        ["order_id"],
    )


def merge_order_states(table: Table, purchases: DataFrame) -> DataFrame:
    """Upsert order states, updating only from strictly later events, and return the merge plan.

    Only the old and new day partitions of changed orders are rewritten.
    """
    is_later = merge.is_newer(["event_ts"])
    plan = merge.plan_merge(table, order_states(purchases), "order_id", is_later)
    plan = materialize(plan, "order-merge")
    merge.apply_merge(table, plan, "order_id")
    return plan


def _max_surrogate_keys(existing_lines: DataFrame, hash_slots: DataFrame) -> DataFrame:
    return (
        existing_lines.withColumn(
            "slot", F.shiftright("item_surrogate_key", _COLLISION_BITS)
        )
        .join(hash_slots, "slot", "semi")
        .groupBy("slot")
        .agg(F.max("item_surrogate_key").alias("last_taken"))
    )


def _with_date_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"order_date": F.col("date"), "date_key": date_key("date")})
