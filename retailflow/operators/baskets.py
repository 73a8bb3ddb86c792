"""Exact item co-occurrence counts that avoid skew from very large baskets.

A typical basket has a few items, and its pairs are counted map-side. However, a basket of n items
generates about n^2 / 2 pairs. To limit the cost:

- Items that occur in only one basket are pruned first; they cannot be in a frequent pair.
- The remaining items are encoded as integers, which makes pairs cheap to count and shuffle.
- Large baskets are split into tiles of a few dozen items, so no task holds an entire one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import salted_join
from retailflow.sources.scratch import materialize

TILE_ITEMS = 64


def find_frequent_pairs(
    basket_items: DataFrame, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Find item pairs that share at least two baskets, given distinct (`basket`, `item`) rows.

    Returns `item_a` < `item_b`, their co-occurrence count `together`, and per-item basket counts
    `baskets_a` and `baskets_b`. `basket_items` is read several times, so materialize it first.
    """
    items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter("baskets > 1")
    )
    # Assign codes in item order so that the encoding preserves the sort order.
    items = items.orderBy("item").withColumn("code", F.monotonically_increasing_id())
    items = materialize(items, "basket-items")
    oversized = (
        basket_items.groupBy("basket").count().filter(F.col("count") > tile_size)
    )
    oversized = materialize(
        oversized.withColumn("tiles", F.ceil(F.col("count") / tile_size)), "baskets"
    )
    encoded = basket_items.join(items, "item").select("basket", "code")
    tiled = salted_join(
        encoded, oversized, "basket", ["code"], "left", counted_in="count"
    )
    pairs = _count_pairs_by_tile(tiled).filter(F.col("together") > 1)
    for side in ("a", "b"):
        item_lookup = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = pairs.join(item_lookup, f"code_{side}")
    return pairs.select("item_a", "item_b", "together", "baskets_a", "baskets_b")


def _count_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    """Count the baskets that contain each co-occurring pair of item codes."""
    tile = F.pmod(F.xxhash64("code"), F.coalesce("tiles", F.lit(1))).alias("tile")
    tiles = basket_items.groupBy("basket", "tiles", tile).agg(
        F.collect_list("code").alias("codes")
    )
    multi_tile = tiles.filter(F.isnotnull("tiles"))
    earlier_tiles = F.explode(F.sequence(F.lit(0), F.col("tile") - 1))
    tile_pairs = (
        multi_tile.filter(F.col("tile") > 0)
        .withColumn("tile", earlier_tiles)
        .join(
            multi_tile.select("basket", "tile", F.col("codes").alias("others")),
            ["basket", "tile"],
        )
    )
    same_tile_pairs = _explode_code_pairs(
        tiles.withColumn("others", F.col("codes"))
    ).filter("one < other")
    pair_key = F.least("one", "other").alias("code_a"), F.greatest(
        "one", "other"
    ).alias("code_b")
    pairs = same_tile_pairs.union(_explode_code_pairs(tile_pairs))
    return pairs.groupBy(*pair_key).agg(F.count("*").alias("together"))


def _explode_code_pairs(tile_pairs: DataFrame) -> DataFrame:
    exploded = tile_pairs.select(F.explode("codes").alias("one"), "others")
    return exploded.select("one", F.explode("others").alias("other"))
