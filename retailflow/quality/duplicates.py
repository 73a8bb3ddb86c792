"""Count, classify and remove duplicates caused by at-least-once delivery."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow import schemas
from retailflow.functions.columns import first_match
from retailflow.operators.dedupe import LOG_ORDER, first_per_key
from retailflow.operators.joins import salted_join
from retailflow.sources.scratch import materialize


def count_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count total rows, null event IDs and duplicates (rows after a key's first) per day."""
    row_count = F.col("count")
    return (
        df.groupBy("date", *key_cols)
        .count()
        .groupBy("date")
        .agg(
            F.sum(row_count).alias("total"),
            F.sum(F.when(F.col("event_id").isNull(), row_count).otherwise(0)).alias(
                "null_event_id"
            ),
            F.sum(row_count - 1).alias("duplicates"),
        )
    )


def deduplicate_events(landed: DataFrame, schema: StructType) -> DataFrame:
    """Keep the first record per non-null event ID, adding a `copies` count and `conflicting` flag.

    Duplicates are compared by a 64-bit hash of their event fields, so only one copy per map task
    is shuffled. The join key is unique on both sides.
    """
    events_with_id = landed.filter(F.col("event_id").isNotNull())
    duplicate_stats = (
        events_with_id.select("event_id", _fingerprint(schema).alias("fingerprint"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        first_per_key(events_with_id, ["event_id"])
        .join(duplicate_stats, "event_id", "left")
        .fillna({"copies": 1, "conflicting": False})
    )


def deduplicate_order_lines(landed_purchases: DataFrame) -> DataFrame:
    """Keep the first line item per product and non-null event ID, adding a `copies` count."""
    lines = landed_purchases.filter(F.col("event_id").isNotNull()).select(
        "event_id",
        "order_id",
        *LOG_ORDER,
        F.posexplode("items").alias("line_index", "line"),
    )
    line_details = F.struct(
        "order_id",
        *schemas.KAFKA_POSITION.names,
        "line_index",
        "line.category",
        "line.quantity",
        F.col("line.price").alias("unit_price"),
        "line.discount_pct",
        F.col("line.final_price").alias("item_revenue"),
    )
    return (
        lines.filter(F.col("line").isNotNull())
        .groupBy("event_id", "line.product_id")
        .agg(
            F.min_by(line_details, F.struct(*LOG_ORDER, "line_index")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("event_id", "product_id", "first.*", "copies")
    )


def key_conflicts(landed: DataFrame, key_col: str) -> DataFrame:
    """Find null or duplicate values of `key_col`, and classify the likely `cause` of each.

    A `collision` spans users, a `follow_up` spans events, a `retry` spans log positions, and a
    `replay` is one record read twice. The expensive distinct counts run only on these keys.
    """
    df = landed.select(
        F.col(key_col).alias("key_value"), "event_id", "user_id", *LOG_ORDER
    )
    has_key = F.col("key_value").isNotNull()
    duplicate_keys = (
        df.filter(has_key).groupBy("key_value").count().filter(F.col("count") > 1)
    )
    duplicate_keys = materialize(duplicate_keys, "repeated-keys")
    duplicate_rows = salted_join(
        df.filter(has_key),
        duplicate_keys,
        "key_value",
        LOG_ORDER,
        "semi",
        counted_in="count",
    )
    cause = first_match(
        [
            (~has_key, "null_key"),
            (F.col("user_count") > 1, "collision"),
            (F.col("event_count") > 1, "follow_up"),
            (F.col("record_count") > 1, "retry"),
        ],
        default="replay",
    )
    return (
        duplicate_rows.unionByName(df.filter(~has_key))
        .groupBy("key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*LOG_ORDER).alias("record_count"),
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .withColumn("cause", cause)
    )


def _fingerprint(schema: StructType) -> Column:
    # xxhash64 skips nulls, so include null flags; otherwise (a, null) and (null, a) would collide.
    null_flags = [F.isnull(path) for path in _field_paths(schema)]
    return F.xxhash64(*schema.names, *null_flags)


def _field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _field_paths(field.dataType, f"{prefix}{field.name}.")
