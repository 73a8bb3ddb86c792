"""Maintain a user dimension with upserts from the activity stream."""

from pyspark.sql import DataFrame

from retailflow.operators.dedupe import LOG_ORDER, latest_per_key
from retailflow.schemas import TIMESTAMP, KAFKA_POSITION, USER_ACCOUNT, build_schema
from retailflow.sources.lake import Lake
from retailflow.sources.live_table import LiveTable
from retailflow.sources.tables import by_hash_of
from retailflow.streaming.runtime import StreamGroup
from retailflow.warehouse import merge
from retailflow.warehouse.model import DIM_USER

# Each user row includes the timestamp and Kafka position of its source event.
LIVE_USER = build_schema(
    USER_ACCOUNT, build_schema(last_event_ts=TIMESTAMP), KAFKA_POSITION
)


def user_table(lake: Lake) -> LiveTable:
    """Return the user dimension table.

    Reads resolve to each user's latest event, so late or replayed events have no effect.
    """
    hash_partitions = [by_hash_of("user_id", DIM_USER.buckets)]
    base_table = lake.table(
        "aggregated",
        "users",
        LIVE_USER,
        partition_by=hash_partitions,
        sort_by=["user_id"],
    )
    return lake.live(base_table, ["user_id"], version=["last_event_ts", *LOG_ORDER])


def track_users(
    streams: StreamGroup, activity: DataFrame, accounts: DataFrame, lake: Lake
) -> LiveTable:
    """Seed the dimension from `accounts` and upsert activity. Any event overrides a seeded row."""
    table = user_table(lake)
    merge.seed(table.base, accounts, "user_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_events = latest_per_key(
            batch_df.dropna(subset=["user_id", "event_ts"]), ["user_id"]
        )
        table.write(
            batch_id, latest_events.withColumnRenamed("event_ts", "last_event_ts")
        )

    streams.each_numbered_batch("users", activity, process_batch)
    return table
