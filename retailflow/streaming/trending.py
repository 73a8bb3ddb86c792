"""Rank products hourly by the number of distinct sessions that added them to a cart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.labels import is_type
from retailflow.operators.dedupe import top_per_key
from retailflow.schemas import BIGINT, TIMESTAMP, INT, TEXT, build_schema
from retailflow.sources.lake import Lake
from retailflow.sources.scratch import cached
from retailflow.sources.tables import Table
from retailflow.streaming.runtime import StreamGroup
from retailflow.streaming.windows import ExactWindows

RANKING = build_schema(
    hour_start=TIMESTAMP,
    place=INT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    cart_sessions=BIGINT,
)

_CART_WINDOWS = ExactWindows(
    "cart",
    "1 hour",
    groups=["product_id"],
    inputs=["session_id"],
    measures=lambda: {"cart_sessions": F.count_distinct("session_id")},
    counts=lambda: is_type("add_to_cart")
    & F.isnotnull("product_id")
    & F.isnotnull("session_id"),
)


def track_trending(
    streams: StreamGroup,
    activity: DataFrame,
    products: DataFrame,
    lake: Lake,
    places: int = 10,
) -> Table:
    """Maintain a table of each hour's top products, left-joined to `products` for their details.

    Counts never decrease, so only an hour's previous top products and those with updated counts
    need to be re-ranked.
    """
    table = lake.aggregated("trending_products", RANKING, "hour_start")
    product_lookup = products.select("product_id", "product_name", "category")

    def process_batch(batch_df: DataFrame) -> None:
        table.recover()
        with cached(batch_df):
            hour_start = F.col("window_start").alias("hour_start")
            updated_counts = _CART_WINDOWS.recount(batch_df, lake).select(
                hour_start, "product_id", "cart_sessions"
            )
            previous_top = table.read().join(
                batch_df.select(hour_start).distinct(), "hour_start", "semi"
            )
            candidates = (
                updated_counts.union(previous_top.select(updated_counts.columns))
                .groupBy("hour_start", "product_id")
                .agg(F.max("cart_sessions").alias("cart_sessions"))
            )
            rank_order = [F.desc("cart_sessions"), "product_id"]
            top_products = top_per_key(candidates, ["hour_start"], rank_order, places)
            table.upsert(
                top_products.join(product_lookup, "product_id", "left"),
                ["hour_start", "place"],
            )

    streams.each_batch(
        "trending_products", _CART_WINDOWS.entries(activity), process_batch
    )
    return table
