"""Warehouse load jobs for a dataset directory. Tables go to `output_dir` or to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.catalog import scratch_database
from retailflow.sources.dataset import Dataset
from retailflow.sources.scratch import materialize, output_folder
from retailflow.sources.tables import store
from retailflow.warehouse import (
    colocation,
    dimensions,
    facts,
    loads,
    merge,
    model,
    rollup,
)
from retailflow.warehouse.store import Warehouse


def warehouse_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the full star schema and return stored and rejected row counts per table."""
    dataset = Dataset(spark, data_dir)
    with scratch_database(spark) as database:
        warehouse = Warehouse(spark, output_folder(spark, output_dir), database)
        return loads.load_star(
            warehouse, dataset, dataset.accounts(), dataset.products()
        )


def dim_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the product dimension from order lines and return each row with its merge action."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, output_dir)
    plan = loads.load_products(warehouse, dataset, dataset.products())
    return merge.with_merge_actions(
        warehouse.read(model.DIM_PRODUCT), plan, "product_id"
    )


def dim_user_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the user dimension from activity and return each row with its merge action."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, output_dir)
    plan = loads.load_users(warehouse, dataset, dataset.accounts())
    return merge.with_merge_actions(warehouse.read(model.DIM_USER), plan, "user_id")


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the date dimension, covering the date range of all events."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, output_dir)
    loads.load_calendar(warehouse, dataset)
    return warehouse.read(model.DIM_DATE)


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order fact table with one row per order, taken from its latest event."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, output_dir)
    loads.load_orders(warehouse, dataset)
    return warehouse.read(model.FACT_ORDERS)


def fact_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order item fact table with one row per order and product."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, output_dir)
    loads.load_lines(warehouse, facts.storable_orders(dataset.purchases()))
    return warehouse.read(model.FACT_ORDER_ITEMS)


def fact_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the activity fact table with one row per event that has the required IDs."""
    dataset, warehouse = _open_dataset_and_warehouse(spark, data_dir, output_dir)
    loads.load_activity(warehouse, dataset)
    return warehouse.read(model.FACT_USER_ACTIVITY)


def fact_orders_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the purchase topic into the landed orders and return each with its merge action.

    An order is `ignored` if none of its topic events is newer, and `untouched` if it has none.
    """
    dataset = Dataset(spark, data_dir)
    table = facts.order_state_table(spark, output_folder(spark, output_dir))
    merge.seed(table, facts.order_states(dataset.purchases()), "order_id")
    plan = facts.merge_order_states(table, dataset.unlanded_purchases())
    plan = plan.replace(merge.UNCHANGED, "ignored", "action")
    return merge.with_merge_actions(table.read(), plan, "order_id", default="untouched")


def user_segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the history of when each user entered and left each segment."""
    history = dimensions.segment_history(Dataset(spark, data_dir).activity())
    return store(history, f"{output_folder(spark, output_dir)}/user_segment_history")


def star_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line revenue with subtotals by currency, month, catalog category and brand."""
    dataset = Dataset(spark, data_dir)
    return rollup.revenue_rollup(dataset.purchases(), dataset.products())


def colocate_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int = colocation.NUM_BUCKETS,
) -> DataFrame:
    """Write the facts bucketed by user and by order, and summarise activity and orders per user."""
    dataset = Dataset(spark, data_dir)
    orders = materialize(facts.storable_orders(dataset.purchases()), "current-orders")
    activity = facts.activity_facts(dataset.activity())
    colocated = colocation.ColocatedFacts(spark, output_folder(spark, output_dir))
    colocated.store(
        facts.order_facts(orders), facts.line_facts(orders), activity, num_buckets
    )
    return colocated.customer_overview()


def _open_dataset_and_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Dataset, Warehouse]:
    return Dataset(spark, data_dir), Warehouse(spark, output_folder(spark, output_dir))
