"""Stream the activity and purchase topics into the lake."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from retailflow.operators import enrich
from retailflow.operators.decode import decode_records
from retailflow.schemas import ACTIVITY_TOPIC, EVENT_SCHEMAS, PURCHASE_TOPIC
from retailflow.session import run_concurrently
from retailflow.sources.lake import (
    ORDER_ITEMS,
    PROCESSED_LAYOUTS,
    Lake,
    with_partition_safe_category,
)
from retailflow.sources.scratch import cached
from retailflow.sources.tables import Table
from retailflow.sources.topics import Topics
from retailflow.streaming import windows
from retailflow.streaming.runtime import StreamGroup

PREVIEW_ROWS = 3

# Pairs of (target table, rows to write).
Outputs = list[tuple[Table, DataFrame]]


def decoded_stream(topics: Topics, topic: str) -> DataFrame:
    return decode_records(topics.stream(topic), EVENT_SCHEMAS[topic])


def activity_stream(topics: Topics) -> DataFrame:
    """Read the activity topic as a stream of processed rows."""
    return enrich.process_activity(decoded_stream(topics, ACTIVITY_TOPIC))


def purchase_stream(topics: Topics) -> DataFrame:
    """Read the purchase topic as a stream of processed rows."""
    return enrich.process_purchases(decoded_stream(topics, PURCHASE_TOPIC))


def raw_outputs(lake: Lake, topic: str, decoded: DataFrame) -> Outputs:
    return [(lake.raw(topic), enrich.with_event_time(decoded))]


def processed_outputs(lake: Lake, topic: str, decoded: DataFrame) -> Outputs:
    """Transform a topic's decoded records into (table, rows) pairs for the processed layer."""
    if topic == ACTIVITY_TOPIC:
        return [(lake.processed(topic), enrich.process_activity(decoded))]
    purchases = enrich.process_purchases(decoded)
    order_items = with_partition_safe_category(enrich.order_lines(purchases))
    return [
        (lake.processed(topic), purchases),
        (lake.processed(ORDER_ITEMS), order_items),
    ]


def write_to_sinks(
    streams: StreamGroup,
    name: str,
    decoded: DataFrame,
    build_outputs: Callable[[DataFrame], Outputs],
) -> None:
    """Fetch and decode each micro-batch once, and append each of its outputs exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_tasks = [
                partial(table.append_once, df, batch_id)
                for table, df in build_outputs(batch_df)
            ]
            run_concurrently(batch_df.sparkSession, *append_tasks)

    streams.each_numbered_batch(name, decoded, process_batch)


def land_raw(streams: StreamGroup, topics: Topics, lake: Lake, topic: str) -> Table:
    """Append every record of a topic to its raw table. Undecodable records get null fields."""
    table = lake.raw(topic)
    raw_df = enrich.with_event_time(decoded_stream(topics, topic))
    streams.each_numbered_batch(f"raw_{topic}", raw_df, table.append_once)
    return table


def ingest_lake(
    streams: StreamGroup, topics: Topics, lake: Lake, lateness: str | None = None
) -> list[Table]:
    """Start the full ingestion into the raw, processed and windowed tables.

    A topic's raw and processed tables are written from the same micro-batches, and retain late and
    duplicate records. The two windowed tables read the topics separately on slower triggers, and
    ignore events that are delayed by more than `lateness`.
    """

    def build_outputs(topic: str, decoded: DataFrame) -> Outputs:
        return raw_outputs(lake, topic, decoded) + processed_outputs(
            lake, topic, decoded
        )

    for topic in EVENT_SCHEMAS:
        write_to_sinks(
            streams,
            f"lake_{topic}",
            decoded_stream(topics, topic),
            partial(build_outputs, topic),
        )
    sales_streams = streams.every(windows.SALES_WINDOW)
    funnel_streams = streams.every(windows.FUNNEL_WINDOW)
    return [
        *map(lake.raw, EVENT_SCHEMAS),
        *map(lake.processed, PROCESSED_LAYOUTS),
        windows.SALES.track(sales_streams, purchase_stream(topics), lake, lateness),
        windows.FUNNEL.track(funnel_streams, activity_stream(topics), lake, lateness),
    ]


def ingest_processed(
    streams: StreamGroup,
    topics: Topics,
    lake: Lake,
    keep_unidentified: bool = False,
    preview_rows: int = PREVIEW_ROWS,
) -> None:
    """Ingest into the three processed tables only, printing a preview of each batch's purchases.

    Records without an event id, including undecodable ones, are dropped unless `keep_unidentified`
    is set.
    """

    def build_outputs(topic: str, decoded: DataFrame) -> Outputs:
        if preview_rows and topic == PURCHASE_TOPIC:
            enrich.process_purchases(decoded).show(preview_rows, truncate=False)
        return processed_outputs(lake, topic, decoded)

    for topic in EVENT_SCHEMAS:
        decoded = decoded_stream(topics, topic)
        decoded = decoded if keep_unidentified else decoded.dropna(subset="event_id")
        write_to_sinks(
            streams, f"processed_{topic}", decoded, partial(build_outputs, topic)
        )
