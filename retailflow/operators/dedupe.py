"""Deterministic deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName
from retailflow.operators.joins import key_hashes, split_by_bloom_filter

LOG_ORDER = ("kafka_offset", "kafka_partition")
EVENT_ORDER = ("event_ts", *LOG_ORDER)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with a one-based row number in `place`.

    Spark plans a rank with a constant limit as a partial top-k before the shuffle, so each map
    task emits at most `count` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = LOG_ORDER
) -> DataFrame:
    """Return the first row per key, in Kafka log order by default. Null is a valid key value."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def latest_per_key(df: DataFrame, keys: Sequence[str], *tie_breakers: str) -> DataFrame:
    """Return the latest row per key by event time, then log position. Null times rank as oldest."""
    newest_first = [F.desc_nulls_last(name) for name in (*EVENT_ORDER, *tie_breakers)]
    return first_per_key(df, keys, newest_first)


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows with a unique key, shuffling only hashes."""
    duplicate_hashes = (
        key_hashes(df, key).groupBy("_hash").count().filter(F.col("count") > 1)
    )
    return split_by_bloom_filter(df, key, duplicate_hashes)


def resolve_duplicates(
    df: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate`, which must keep one row per key, to possible duplicates only.

    Intended for wide rows with few duplicates. Rows known to be unique are kept without a shuffle.
    """
    candidates, unique_rows = split_duplicate_candidates(df, key)
    return unique_rows.unionByName(deduplicate(candidates))


def distinct_events(
    events: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Keep the first row per non-null `event_id` if it has a valid time and matches `condition`.

    Returns `event_id`, the log position, `event_ts` and `columns`. A retry may differ from the
    original, so `condition` cannot filter rows before deduplication. Non-matching rows are still
    shuffled so that they suppress later duplicates, but their payload is set to null first.
    """
    is_eligible = F.col("event_ts").isNotNull()
    if condition is not None:
        is_eligible &= condition
    projected = events.filter(F.col("event_id").isNotNull()).select(
        "event_id",
        *LOG_ORDER,
        F.when(is_eligible, F.struct("event_ts", *columns)).alias("content")
    )
    deduplicated = first_per_key(projected, ["event_id"]).filter(
        F.col("content").isNotNull()
    )
    return deduplicated.select("event_id", *LOG_ORDER, "content.*")
