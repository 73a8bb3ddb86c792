"""Product analytics: conversion, cart abandonment, market basket analysis and navigation rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.clock import DAY, MINUTE, shift_timestamp, time_bucket
from retailflow.functions.labels import is_paid, is_type
from retailflow.operators.baskets import find_frequent_pairs
from retailflow.operators.dedupe import EVENT_ORDER, distinct_events, latest_per_key
from retailflow.operators.graph import page_rank
from retailflow.operators.joins import union_all
from retailflow.operators.timeline import Timeline, preceding
from retailflow.sources.scratch import materialize

# A product in a cart counts as abandoned unless it is purchased within this window.
CART_ABANDONMENT_WINDOW = DAY


def purchased_products(purchases: DataFrame) -> DataFrame:
    """Explode each paid event's first occurrence by `product_id`, with user, session and time."""
    with_product_ids = purchases.withColumn("product_id", F.col("items.product_id"))
    paid = distinct_events(
        with_product_ids, ["user_id", "session_id", "product_id"], is_paid()
    )
    return paid.withColumn("product_id", F.explode("product_id")).dropna(
        subset="product_id"
    )


def abandoned_products(
    activity: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Return cart items not purchased by the same session or user within the abandonment window."""
    cart_keys = ["session_id", "product_id"]
    is_cart_change = is_type("add_to_cart", "remove_from_cart")
    cart_events = distinct_events(
        activity, [*cart_keys, "user_id", "event_type"], is_cart_change
    )
    cart_items = (
        latest_per_key(cart_events.dropna(subset=cart_keys), cart_keys)
        .filter(is_type("add_to_cart"))
        .select(*cart_keys, "user_id", F.col("event_ts").alias("added_at"))
    )
    purchased = purchased_products(purchases)
    for buyer_key in ("session_id", "user_id"):
        cart_items = _anti_join_purchases(buyer_key, cart_items, purchased)
    with_prices = cart_items.join(products, "product_id", "left")
    return with_prices.select(
        *cart_keys, "user_id", "added_at", "product_name", "base_price"
    )


def _anti_join_purchases(
    buyer_key: str, cart_items: DataFrame, purchased: DataFrame
) -> DataFrame:
    """Anti join cart items to purchases on a time range, using a single-row lookup per item.

    Time is bucketed by the length of the abandonment window. An item's range then spans the end of
    its own bucket and the start of the next, so only the last purchase in its own bucket and the
    first purchase in the next need to be checked.
    """
    join_keys = [buyer_key, "product_id", "slot"]
    purchase_bucket = time_bucket("event_ts", CART_ABANDONMENT_WINDOW)
    paid_at = F.col("event_ts")
    purchase_bounds = (
        purchased.withColumn(
            "slot", F.explode(F.array(purchase_bucket, purchase_bucket - 1))
        )
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("slot") == purchase_bucket, paid_at)).alias(
                "last_in_slot"
            ),
            F.min(F.when(F.col("slot") != purchase_bucket, paid_at)).alias(
                "first_in_next"
            ),
        )
    )
    deadline = shift_timestamp("added_at", CART_ABANDONMENT_WINDOW)
    was_bought = (F.col("last_in_slot") >= F.col("added_at")) | (
        F.col("first_in_next") <= deadline
    )
    return (
        cart_items.withColumn("slot", time_bucket("added_at", CART_ABANDONMENT_WINDOW))
        .join(purchase_bounds, join_keys, "left")
        .filter(~was_bought.eqNullSafe(True))
        .select(cart_items.columns)
    )


def conversion_by_product(
    activity: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count view, cart and purchase sessions per product, or 0 for catalog products with none."""
    group_keys = ["product_id", "session_id"]
    browse_flags = activity.filter(is_type("product_view", "add_to_cart")).select(
        *group_keys,
        is_type("product_view").alias("viewed"),
        is_type("add_to_cart").alias("carted")
    )
    purchase_flags = lines.filter(is_paid()).select(
        *group_keys, F.lit(True).alias("bought")
    )
    session_counts = (
        union_all([browse_flags, purchase_flags])
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*(F.bool_or(flag).alias(flag) for flag in ("viewed", "carted", "bought")))
        .groupBy("product_id")
        .agg(
            F.count_if("viewed").alias("view_sessions"),
            F.count_if("carted").alias("cart_sessions"),
            F.count_if("bought").alias("buy_sessions"),
            F.count_if(F.col("viewed") & F.col("bought")).alias("view_buy_sessions"),
        )
    )
    return (
        products.select("product_id", "category")
        .join(session_counts, "product_id", "full")
        .fillna(0)
        .withColumn(
            "view_to_buy_rate", F.try_divide("view_buy_sessions", "view_sessions")
        )
    )


def product_affinities(lines: DataFrame) -> DataFrame:
    """Compute confidence (both directions) and lift for product pairs in two or more paid orders."""
    basket_items = (
        lines.filter(is_paid()).select("order_id", "product_id").toDF("basket", "item")
    )
    basket_items = materialize(basket_items.dropna().distinct(), "baskets")
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence_a_to_b = F.col("pair_orders") / F.col("orders_a")
    return (
        find_frequent_pairs(basket_items)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumns(
            {
                "confidence_a_to_b": confidence_a_to_b,
                "confidence_b_to_a": F.col("pair_orders") / F.col("orders_b"),
                "lift": confidence_a_to_b * total_orders / F.col("orders_b"),
            }
        )
    )


def navigation_rank(activity: DataFrame) -> DataFrame:
    """Compute each viewed product's in/out transition counts and PageRank over page transitions."""
    view_keys = ["session_id", "product_id"]
    views = distinct_events(activity, view_keys, is_type("product_view")).dropna(
        subset=view_keys
    )
    timeline = Timeline(
        ["session_id"], EVENT_ORDER, time_bucket("event_ts", 10 * MINUTE)
    )
    # A view that does not follow a different product adds no edge, but its product is still a node.
    source = F.nullif("viewed_before", "product_id").alias("source")
    transitions = materialize(
        timeline.annotate(views, viewed_before=preceding("product_id"))
        .groupBy(source, F.col("product_id").alias("target"))
        .agg(F.count("*").alias("weight")),
        "product-moves",
    )
    edges = transitions.dropna(subset="source")
    node_metrics = [
        edges.select(F.col("target").alias("node"), F.col("weight").alias("moves_in")),
        edges.select(F.col("source").alias("node"), F.col("weight").alias("moves_out")),
        page_rank(transitions.select(F.col("target").alias("node")).distinct(), edges),
    ]
    return (
        union_all(node_metrics)
        .groupBy(F.col("node").alias("product_id"))
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("moves_in", "moves_out", "score")
            )
        )
        .fillna(0)
    )
