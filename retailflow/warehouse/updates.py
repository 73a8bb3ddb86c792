"""Incrementally update a loaded star schema from newly sent events, without a full reload.

Each stored row carries the `origin` of its source event, so new events, including late-arriving
ones, are compared with the stored row using the same precedence rule as a full load.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.enrich import order_lines
from retailflow.operators.joins import key_hashes, split_by_bloom_filter, union_all
from retailflow.session import run_concurrently
from retailflow.sources.dataset import Dataset, LandedEvents
from retailflow.sources.lake import Lake
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Table
from retailflow.warehouse import dimensions, facts, model
from retailflow.warehouse.store import Warehouse


def update_star(warehouse: Warehouse, events: Dataset | Lake, since: dt.date) -> None:
    """Merge the landed rows sent on or after `since`, regardless of their event time."""
    recent_events = LandedEvents(events.landed()).sent(first=since)
    merge_events(warehouse, recent_events.activity(), recent_events.purchases())


def merge_events(
    warehouse: Warehouse, activity: DataFrame, purchases: DataFrame
) -> None:
    """Merge processed rows into all dimensions and facts.

    The result matches a full load, except for load timestamps and surrogate keys. The merge is
    idempotent, so input batches may overlap and an interrupted merge can be rerun.
    """
    users = warehouse.table(model.DIM_USER)
    products = warehouse.table(model.DIM_PRODUCT)
    warehouse.create()
    run_concurrently(
        warehouse.spark,
        lambda: _merge_activity(warehouse, activity),
        lambda: _merge_orders(warehouse, purchases),
        lambda: dimensions.merge_users(users, activity),
        lambda: dimensions.merge_products(products, order_lines(purchases)),
        lambda: _extend_dim_date(
            warehouse, union_all([activity, purchases]).select("date")
        ),
    )
    warehouse.refresh(model.STAR_TABLES)


def _merge_activity(warehouse: Warehouse, activity: DataFrame) -> None:
    """Append new events. Rewrite a date partition only for a duplicate from earlier in the log."""
    table = warehouse.table(model.FACT_USER_ACTIVITY)
    is_earlier = F.col("origin") < F.col("stored.origin")
    upserts = _select_rows_to_upsert(
        table, facts.activity_facts(activity), "event_id", is_earlier
    )
    updates = upserts.dropna(subset="stored")
    table.upsert(updates, ["event_id"], replaces=updates.select("stored.*"))
    table.append(upserts.filter(F.isnull("stored")))
    warehouse.add_rejected(
        model.FACT_USER_ACTIVITY, facts.rejected(activity, facts.ACTIVITY_IDS)
    )


def _merge_orders(warehouse: Warehouse, purchases: DataFrame) -> None:
    """Upsert orders and their lines, removing outdated versions from any date partition."""
    orders = warehouse.table(model.FACT_ORDERS)
    lines = warehouse.table(model.FACT_ORDER_ITEMS)
    is_later = F.col("origin") > F.col("stored.origin")
    candidates = facts.storable_orders(purchases)
    upserts = _select_rows_to_upsert(
        orders, model.FACT_ORDERS.with_origin(candidates), "order_id", is_later
    )
    # Write the lines first: until the order row is stored, a retry selects that order again.
    lines.recover()
    line_rows = facts.line_facts(
        upserts, lines.read().join(upserts, "order_id", "anti")
    )
    lines.upsert(
        line_rows, ["order_id"], replaces=lines.read().join(upserts, "order_id", "semi")
    )
    outdated_orders = upserts.dropna(subset="stored").select("stored.*")
    orders.upsert(facts.order_facts(upserts), ["order_id"], replaces=outdated_orders)
    warehouse.add_rejected(
        model.FACT_ORDERS, facts.rejected(purchases, facts.ORDER_IDS)
    )


def _select_rows_to_upsert(
    table: Table, source: DataFrame, key: str, update_condition: Column
) -> DataFrame:
    """Return the source rows that have a new key or satisfy `update_condition`.

    The matching target row is exposed as the `stored` column. Both sides are prefiltered by key
    hash, so only rows that may match are shuffled.
    """
    table.recover()
    source = materialize(source, "candidates")
    target = table.read()
    shared_hashes = key_hashes(target, key).join(
        key_hashes(source, key), "_hash", "semi"
    )
    shared_hashes = materialize(shared_hashes, "shared-keys")
    target_candidates, _ = split_by_bloom_filter(target, key, shared_hashes)
    source_candidates, new_rows = split_by_bloom_filter(source, key, shared_hashes)
    joined = source_candidates.join(
        target_candidates.select(key, F.struct("*").alias("stored")), key, "left"
    )
    return materialize(
        union_all([joined.filter(F.isnull("stored") | update_condition), new_rows]),
        "winners",
    )


def _extend_dim_date(warehouse: Warehouse, event_dates: DataFrame) -> None:
    table = warehouse.table(model.DIM_DATE)
    table.recover()
    existing_dates = table.read().select(F.col("full_date").alias("date"))
    table.rewrite(
        dimensions.build_date_dimension(existing_dates.union(event_dates)),
        partitions=[],
    )
