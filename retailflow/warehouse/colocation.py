"""A secondary copy of the fact tables, hash-partitioned by user or order instead of by day.

A customer or order lookup reads one bucket per table. Each bucket is a directory rather than a
single file, so one skewed by a shared account is still written and read by many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.joins import union_all
from retailflow.session import run_concurrently
from retailflow.sources import files
from retailflow.sources.tables import Table, by_hash_of
from retailflow.warehouse.model import (
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    FACT_USER_ACTIVITY,
    TableModel,
)

NUM_BUCKETS = 64
FACTS = {
    fact.name: fact for fact in (FACT_ORDERS, FACT_ORDER_ITEMS, FACT_USER_ACTIVITY)
}

# The bucket key and the sort order within files for each fact table.
_LAYOUTS = {
    FACT_ORDERS.name: ("user_id", ["order_date", "payment_status"]),
    FACT_USER_ACTIVITY.name: ("user_id", ["event_ts", "event_type"]),
    FACT_ORDER_ITEMS.name: ("order_id", ["order_date", "category"]),
}


@dataclass(frozen=True)
class ColocatedFacts:
    """The three fact tables under one root. A user's orders and activity share a bucket number."""

    spark: SparkSession
    root: str

    def store(
        self,
        orders: DataFrame,
        lines: DataFrame,
        activity: DataFrame,
        num_buckets: int = NUM_BUCKETS,
    ) -> None:
        """Overwrite all three fact tables with the given rows."""
        files.write_text_file(self.spark, f"{self.root}/_parts", str(num_buckets))
        run_concurrently(
            self.spark,
            lambda: self.table(FACT_ORDERS).overwrite(orders),
            lambda: self.table(FACT_ORDER_ITEMS).overwrite(lines),
            lambda: self.table(FACT_USER_ACTIVITY).overwrite(activity),
        )

    def tables(self) -> dict[str, Table]:
        """Return the three tables by name, or an empty dict if they have never been written."""
        is_stored = files.exists(self.spark, f"{self.root}/_parts")
        return {name: self.table(fact) for name, fact in FACTS.items() if is_stored}

    def table(self, fact: TableModel) -> Table:
        bucket_key, sort_cols = _LAYOUTS[fact.name]
        path = f"{self.root}/{fact.name}"
        return Table(
            self.spark,
            path,
            fact.schema,
            [by_hash_of(bucket_key, self._parts)],
            sort_cols,
        )

    def look_up(self, fact: TableModel, key_value: str | None) -> DataFrame:
        """Return one user's orders or activity, or one order's line items."""
        bucket_key, _ = _LAYOUTS[fact.name]
        key_literal = F.lit(key_value).cast("string")
        table = self.table(fact)
        partitions = table.partitions_of(
            self.spark.range(1).select(key_literal.alias(bucket_key))
        )
        return table.read_partitions(partitions).filter(
            F.col(bucket_key).eqNullSafe(key_literal)
        )

    def customer_overview(self) -> DataFrame:
        """Count each user's events, orders, orders in sessions with activity, lines and units."""
        lines_by_order = self.table(FACT_ORDER_ITEMS).read().groupBy("order_id")
        lines_by_order = lines_by_order.agg(
            F.count("*").alias("line_count"), F.sum("quantity").alias("units")
        )
        orders = (
            self.table(FACT_ORDERS).read().select("user_id", "session_id", "order_id")
        )
        activity = self.table(FACT_USER_ACTIVITY).read()
        # Union and aggregate orders with session activity to avoid join skew from very active users.
        session_totals = (
            union_all([activity, orders.join(lines_by_order, "order_id", "left")])
            .groupBy("user_id", "session_id")
            .agg(
                F.count("event_id").alias("events"),
                F.max("event_ts").alias("last_event_ts"),
                F.count("order_id").alias("orders"),
                F.sum("line_count").alias("line_count"),
                F.sum("units").alias("units"),
            )
        )
        is_tracked = F.isnotnull("session_id") & (F.col("events") > 0)
        user_totals = session_totals.groupBy("user_id").agg(
            F.sum("events").alias("events"),
            F.max("last_event_ts").alias("last_event_ts"),
            F.sum("orders").alias("orders"),
            F.sum(F.when(is_tracked, F.col("orders"))).alias("tracked_orders"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
        return user_totals.fillna(0)

    @property
    def _parts(self) -> int:
        return int(files.read_text_file(self.spark, f"{self.root}/_parts"))
