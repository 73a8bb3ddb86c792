"""Warehouse load jobs. Each is idempotent and safe to rerun after an interruption."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import date_key
from retailflow.operators import summaries
from retailflow.operators.joins import union_all, union_labelled
from retailflow.period import Period, collect_distinct_days
from retailflow.session import run_concurrently
from retailflow.sources.dataset import EventTables, event_dates
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Table
from retailflow.warehouse import dimensions, facts, merge, model
from retailflow.warehouse.store import Warehouse


def load_products(
    warehouse: Warehouse, events: EventTables, catalog: DataFrame | None
) -> DataFrame:
    """Seed the product dimension from `catalog`, merge in order lines, and return the merge plan."""
    table = warehouse.table(model.DIM_PRODUCT)
    if catalog is not None:
        merge.seed(table, catalog, "product_id")
    return dimensions.merge_products(table, events.order_items())


def load_users(
    warehouse: Warehouse, events: EventTables, accounts: DataFrame | None
) -> DataFrame:
    """Seed the user dimension from `accounts`, merge in activity, and return the merge plan."""
    table = warehouse.table(model.DIM_USER)
    if accounts is not None:
        merge.seed(table, accounts, "user_id")
    return dimensions.merge_users(table, events.activity())


def load_calendar(warehouse: Warehouse, events: EventTables) -> None:
    warehouse.table(model.DIM_DATE).overwrite(
        dimensions.build_date_dimension(event_dates(events))
    )


def load_orders(warehouse: Warehouse, events: EventTables) -> DataFrame:
    """Rebuild the order fact table and return the rejected rows."""
    return _load_orders(warehouse, events, facts.storable_orders(events.purchases()))


def load_lines(warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild the line item fact table from the same `storable_orders` as the order fact table."""
    warehouse.table(model.FACT_ORDER_ITEMS).overwrite(facts.line_facts(orders))


def load_activity(warehouse: Warehouse, events: EventTables) -> DataFrame:
    """Rebuild the activity fact table and return the rejected rows."""
    activity = events.activity()
    fact = model.FACT_USER_ACTIVITY
    rejected_df = facts.rejected(activity, facts.ACTIVITY_IDS)
    table = warehouse.table(fact).suited_to(
        activity.withColumn("date_key", date_key("date"))
    )
    return _load_fact(
        warehouse, fact, table, facts.activity_facts(activity), rejected_df
    )


def load_star(
    warehouse: Warehouse,
    events: EventTables,
    accounts: DataFrame | None = None,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Create the warehouse, load all dimensions and facts, and validate their keys.

    Returns each table's loaded and rejected row counts, computed from the written data.
    """
    warehouse.create()

    def load_orders_and_lines() -> None:
        orders = materialize(
            facts.storable_orders(events.purchases()), "current-orders"
        )
        run_concurrently(
            warehouse.spark,
            lambda: _load_orders(warehouse, events, orders),
            lambda: load_lines(warehouse, orders),
        )

    run_concurrently(
        warehouse.spark,
        lambda: load_activity(warehouse, events),
        load_orders_and_lines,
        lambda: load_users(warehouse, events, accounts),
        lambda: load_products(warehouse, events, catalog),
        lambda: load_calendar(warehouse, events),
    )
    warehouse.check_keys()
    warehouse.refresh(model.STAR_TABLES)

    def count_rows(table: model.TableModel) -> DataFrame:
        df = union_all(
            [warehouse.read(table).select(), warehouse.rejected(table).read()]
        )
        return df.agg(
            F.count_if(F.col("reason").isNull()).alias("row_count"),
            F.count("reason").alias("rejected_rows"),
        )

    return union_labelled(
        "table_name", {table.name: count_rows(table) for table in model.STAR_TABLES}
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each star table's row count and control total, plus the overall `rejected` count.

    Two loads of the same events produce the same totals, regardless of how they were batched.
    """
    control_cols = {
        model.FACT_USER_ACTIVITY.name: "session_duration_sec",
        model.FACT_ORDERS.name: "item_count",
        model.FACT_ORDER_ITEMS.name: "quantity",
        model.DIM_USER.name: "account_age_days",
        model.DIM_PRODUCT.name: "base_price",
        model.DIM_DATE.name: "date_key",
    }

    def compute_totals(df: DataFrame, control_col: Column) -> DataFrame:
        total = F.coalesce(F.sum(control_col), F.lit(0)).cast("decimal(38,2)")
        return df.agg(F.count("*").alias("row_count"), total.alias("control_total"))

    totals_by_table = {
        table.name: compute_totals(
            warehouse.read(table), F.col(control_cols[table.name])
        )
        for table in model.STAR_TABLES
    }
    rejected_df = union_all(
        warehouse.rejected(table).read().select() for table in model.STAR_TABLES
    )
    return union_labelled(
        "table_name",
        totals_by_table | {"rejected": compute_totals(rejected_df, F.lit(0))},
    )


def replace_summary_days(
    warehouse: Warehouse,
    table: model.TableModel,
    summary: DataFrame,
    days: Sequence[dt.date],
) -> None:
    """Overwrite the given day partitions with `summary`, clearing days for which it has no rows."""
    warehouse.table(table).replace(table.fit(summary), days)
    warehouse.refresh([table])


def reload_daily_sales(
    warehouse: Warehouse, events: EventTables, period: Period
) -> None:
    """Repair the sales summary by rebuilding a period from events, leaving other days unchanged.

    Oversized codes are nulled before grouping to preserve a single row per day, country and
    currency.
    """
    table = warehouse.table(model.DAILY_SALES)
    existing_days = collect_distinct_days(table.read(period.contains()))
    summary = summaries.daily_sales(
        null_oversized_market_codes(events.purchases(period))
    )
    replace_summary_days(warehouse, model.DAILY_SALES, summary, existing_days)


def null_oversized_market_codes(purchases: DataFrame) -> DataFrame:
    return model.null_oversized_strings(
        purchases, only=["country_code", "payment_currency"]
    )


def _load_orders(
    warehouse: Warehouse, events: EventTables, orders: DataFrame
) -> DataFrame:
    rejected_df = facts.rejected(events.purchases(), facts.ORDER_IDS)
    table = warehouse.table(model.FACT_ORDERS)
    return _load_fact(
        warehouse, model.FACT_ORDERS, table, facts.order_facts(orders), rejected_df
    )


def _load_fact(
    warehouse: Warehouse,
    fact: model.TableModel,
    table: Table,
    valid_df: DataFrame,
    rejected_df: DataFrame,
) -> DataFrame:
    stored_rejects, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.reject(fact, rejected_df),
        lambda: table.overwrite(valid_df),
    )
    return stored_rejects
