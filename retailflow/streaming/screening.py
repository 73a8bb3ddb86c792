"""Validate and deduplicate messages for consumers, quarantining invalid ones for inspection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions.clock import duration_micros, parse_timestamp
from retailflow.functions.columns import first_match, evaluate_once
from retailflow.operators.decode import decode_json
from retailflow.operators.dedupe import LOG_ORDER
from retailflow.operators.joins import salted_join, union_all, union_labelled
from retailflow.session import run_concurrently
from retailflow.sources.lake import Lake
from retailflow.sources.scratch import cached
from retailflow.sources.tables import Table
from retailflow.sources.topics import Topics
from retailflow.streaming.runtime import StreamGroup

ARRIVAL_ORDER = ("kafka_timestamp", *LOG_ORDER)
_SPAN_TYPE = "struct<start timestamp, end timestamp>"


def with_error(records: DataFrame, topic: str) -> DataFrame:
    """Decode records and add `error`: the first decoding or validation error, or null if valid."""
    validation_error = first_match(
        [
            (F.isnull("event_id"), "no_event_id"),
            (F.isnull(parse_timestamp("timestamp")), "bad_timestamp"),
        ]
    )
    decoded = decode_json(records, "message_value", schemas.EVENT_SCHEMAS[topic])
    return decoded.withColumn(
        "error", evaluate_once(F.coalesce("decode_error", validation_error))
    )


def valid_records_table(lake: Lake, topic: str) -> Table:
    schema = schemas.build_schema(schemas.KAFKA_METADATA, schemas.EVENT_SCHEMAS[topic])
    return lake.screened(topic, schema)


def split_unusable(streams: StreamGroup, topics: Topics, lake: Lake) -> Table:
    """Route valid records to their topic's `valid_records_table` and quarantine the rest.

    Returns the quarantine table, which stores the original messages verbatim.
    """
    invalid_by_topic = {}
    for topic in schemas.EVENT_SCHEMAS:
        records = with_error(topics.stream(topic), topic)
        valid_df = records.filter(F.isnull("error"))
        streams.append(f"usable_{topic}", valid_df, valid_records_table(lake, topic))
        invalid_by_topic[topic] = records.filter(F.isnotnull("error")).select(
            *schemas.KAFKA_POSITION.names,
            F.col("message_value").alias("original_event"),
            "error",
            F.current_timestamp().alias("dlq_timestamp"),
        )
    invalid_df = union_labelled("topic", invalid_by_topic)
    quarantine_table = lake.daily(
        "quarantine", "messages", invalid_df.schema, "dlq_timestamp"
    )
    streams.append("quarantine", invalid_df, quarantine_table)
    return quarantine_table


def unidentified_purchases(lake: Lake) -> Table:
    return lake.table("quarantine", "unidentified_purchases", schemas.LANDED_PURCHASE)


def pass_new_purchases(
    streams: StreamGroup,
    decoded: DataFrame,
    lake: Lake,
    landed: DataFrame | None = None,
) -> Table:
    """Deduplicate purchases by event id, appending the first arrival and quarantining null ids.

    The deduplication state never expires. Ids in `landed`, a stream of previously ingested rows,
    are treated as already seen.
    """
    deduplicated_table = lake.screened("new_purchases", schemas.LANDED_PURCHASE)
    quarantine_table = unidentified_purchases(lake)
    has_event_id = F.isnotnull("event_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: deduplicated_table.append_once(
                batch_df.filter(has_event_id), batch_id
            ),
            lambda: quarantine_table.append_once(
                batch_df.filter(~has_event_id), batch_id
            ),
        )

    _write_deduplicated(
        streams,
        "new_purchases",
        decoded,
        _first_record_per_event(decoded, landed),
        write_batch,
    )
    return deduplicated_table


def pass_new_activity(
    streams: StreamGroup, decoded: DataFrame, lake: Lake, horizon: str | None = None
) -> Table:
    """Deduplicate activity by event id, appending the first arrival and all records with null ids.

    A send-time `horizon` bounds the state: a duplicate is dropped if it was sent within the horizon
    of an earlier copy, and kept after twice the horizon. The first copy is kept however late it is.
    """
    deduplicated_table = lake.screened("new_activity", schemas.LANDED_ACTIVITY)
    first_records = _first_record_per_event(decoded, horizon=horizon)
    _write_deduplicated(
        streams, "new_activity", decoded, first_records, deduplicated_table.append_once
    )
    return deduplicated_table


def _first_record_per_event(
    decoded: DataFrame, landed: DataFrame | None = None, horizon: str | None = None
) -> DataFrame:
    """Return an `owner` struct per `event_id`: its first record's position and send-time window.

    Unlike `dropDuplicates`, an aggregate picks a deterministic copy and partially aggregates hot
    keys before the shuffle. The state holds only ids and positions, and batches scan no history.
    """
    arrival = F.struct(F.current_timestamp().alias("batch_time"), *ARRIVAL_ORDER).alias(
        "by"
    )
    candidates = decoded.select(
        "event_id", "kafka_timestamp", F.struct(arrival).alias("claim")
    )
    if landed is not None:
        # Nulls sort first, so an already landed id takes precedence over any incoming record.
        null_arrival = F.struct(F.lit(None).alias("by")).alias("claim")
        candidates = candidates.union(
            landed.select("event_id", "kafka_timestamp", null_arrival)
        )
    candidates = candidates.dropna(subset="event_id")
    dedupe_window = F.lit(None).cast(_SPAN_TYPE)
    if horizon:
        (horizon_micros,) = (
            decoded.sparkSession.range(1).select(duration_micros(horizon)).first()
        )
        candidates = candidates.withWatermark("kafka_timestamp", horizon)
        dedupe_window = F.window(
            "kafka_timestamp", f"{2 * horizon_micros} microseconds", horizon
        )
    first_records = candidates.groupBy("event_id", dedupe_window.alias("span")).agg(
        F.min("claim").alias("claim")
    )
    return first_records.select(
        "event_id", F.struct("claim.by", "span.start", "span.end").alias("owner")
    )


def _write_deduplicated(
    streams: StreamGroup,
    name: str,
    decoded: DataFrame,
    first_records: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Deduplicate each micro-batch against `first_records` and pass the result to `write_batch`."""

    def is_duplicate_of(first_record: Column) -> Column:
        send_time = F.col("kafka_timestamp")
        in_window = first_record["start"].isNull() | (
            first_record["start"] <= send_time
        ) & (send_time < first_record["end"])
        first_position = F.struct(*(first_record["by"][field] for field in LOG_ORDER))
        return in_window & (first_position != F.struct(*LOG_ORDER))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation so the state advances even if `write_batch` skips a replayed batch.
            batch_df.count()
            first_records_by_id = batch_df.dropna(subset="owner").groupBy("event_id")
            first_records_by_id = first_records_by_id.agg(
                F.collect_list("owner").alias("owners")
            )
            records = batch_df.filter(F.isnull("owner"))
            joined_df = salted_join(
                records, first_records_by_id, "event_id", LOG_ORDER, "left"
            )
            write_batch(
                joined_df.filter(~F.exists("owners", is_duplicate_of).eqNullSafe(True)),
                batch_id,
            )

    streams.each_numbered_batch(
        name, union_all([decoded, first_records]), process_batch, mode="update"
    )
