"""Revenue subtotals over the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.labels import is_paid
from retailflow.warehouse import facts

ROLLUP_LEVELS = ("payment_currency", "month_start", "category", "brand")


def revenue_rollup(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up paid line revenue by currency, month, category and brand, with subtotals per `depth`.

    Category and brand come from `products`. Currencies are never added together, so there is
    no grand total. `depth` distinguishes nulls in subtotal rows from nulls in the data.
    """
    orders = facts.current_orders(purchases).filter(
        is_paid() & F.col("date").isNotNull()
    )
    lines = facts.deduplicate_lines_by_product(facts.non_null_lines(orders)).select(
        "order_id",
        "product_id",
        "payment_currency",
        F.trunc("date", "month").alias("month_start"),
        "quantity",
        "item_revenue",
    )
    # No join hint: Spark broadcasts a small product catalog and otherwise splits skewed partitions.
    enriched_lines = lines.join(
        products.select("product_id", "category", "brand"), "product_id", "left"
    )
    grouping_sets = [
        ROLLUP_LEVELS[:depth] for depth in range(1, len(ROLLUP_LEVELS) + 1)
    ]
    return (
        enriched_lines.groupingSets(grouping_sets, *ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            money.total("item_revenue").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("orders"),
        )
        .select("depth", *ROLLUP_LEVELS, "revenue", "units", "orders")
    )
