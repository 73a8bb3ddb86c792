"""Publish outbox events to topics, republish landed events and replay dead letters.

Messages are keyed by user, so each user's events share a partition. Ordering is also preserved for
new events.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions import json_text
from retailflow.functions.columns import first_match
from retailflow.operators.decode import MALFORMED, decode_json
from retailflow.operators.dedupe import LOG_ORDER, first_per_key
from retailflow.operators.joins import salted_join, union_all, anti_join_history
from retailflow.schemas import (
    ACTIVITY_TOPIC,
    DEAD_LETTER_TOPIC,
    PURCHASE_TOPIC,
    TEXT,
    build_schema,
)
from retailflow.session import run_concurrently
from retailflow.sources.scratch import cached, materialize
from retailflow.sources.tables import store
from retailflow.sources.topics import (
    PARTITION_COUNTS,
    SOURCE_POSITION,
    TopicFolder,
    Topics,
)
from retailflow.streaming.runtime import StreamGroup

log = logging.getLogger(__name__)

UNKNOWN_USER_KEY = "unknown"
DEAD_LETTER_KEY = "dlq"

_ROUTING_FIELDS = schemas.select_fields(
    schemas.EVENT_HEADER, "event_id", "event_type", "user_id"
)
_MALFORMED_ERROR = "The payload is not one well-formed JSON object"
_OVERSIZED_ERROR = "The payload is larger than its topic accepts"
# An oversized payload is embedded byte for byte as the last field of its dead letter.
_OVERSIZED_PAYLOAD_PATTERN = (
    rf'(?s)\A\{{"error":"{_OVERSIZED_ERROR}",[^,]*,"original_event":(.*)\}}\z'
)


def route_messages(outbox_df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Convert outbox rows to messages and assign each a `topic`.

    A payload that is not a JSON object or exceeds the topics' `max_bytes` limit goes to the
    dead-letter topic. Sent unchanged, one such record would fail its batch on every restart.
    """
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    dlq_timestamp = F.date_format(now_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(
        "dlq_timestamp"
    )
    malformed_envelope = json_text.serialize(
        F.col("payload").alias("original_event"),
        F.lit(_MALFORMED_ERROR).alias("error"),
        dlq_timestamp,
    )
    oversized_template = (
        f'{{"error":"{_OVERSIZED_ERROR}","dlq_timestamp":"%s","original_event":%s}}'
    )
    dead_letter = F.when(F.col("decode_error") == MALFORMED, malformed_envelope).when(
        _exceeds_max_bytes("payload", max_bytes),
        F.format_string(oversized_template, dlq_timestamp, "payload"),
    )
    is_dead_letter = F.isnotnull("letter")
    return (
        decode_json(outbox_df, "payload", _ROUTING_FIELDS)
        .withColumn("letter", dead_letter)
        .select(
            F.when(is_dead_letter, DEAD_LETTER_TOPIC)
            .otherwise(_event_topic())
            .alias("topic"),
            F.col("outbox_id").alias("sequence"),
            F.when(is_dead_letter, DEAD_LETTER_KEY)
            .otherwise(_user_key())
            .alias("message_key"),
            F.coalesce("letter", "payload").alias("message_value"),
        )
    )


def publish(
    streams: StreamGroup,
    outbox_df: DataFrame,
    topics: Topics,
    max_bytes: int | None = None,
) -> None:
    """Publish a stream of outbox rows. A micro-batch commits only after all its messages are sent."""

    def send_batch(messages_df: DataFrame) -> None:
        with cached(messages_df):
            topic_counts = Counter(dict(messages_df.groupBy("topic").count().collect()))
            _send_routed(
                messages_df, PARTITION_COUNTS, partial(topics.send, in_order=True)
            )
        log.info(
            "Published activity=%d purchases=%d errors=%d",
            topic_counts[ACTIVITY_TOPIC],
            topic_counts[PURCHASE_TOPIC],
            topic_counts[DEAD_LETTER_TOPIC],
        )

    streams.each_batch("publish", route_messages(outbox_df, max_bytes), send_batch)


def as_messages(landed_df: DataFrame, topic: str) -> DataFrame:
    """Deduplicate landed records that have an event ID and serialize them back into messages."""
    # Rows at the same log position are identical, and ranking is far cheaper than `dropDuplicates`.
    deduplicated_df = first_per_key(
        landed_df.dropna(subset="event_id"), LOG_ORDER, ["kafka_timestamp"]
    )
    return deduplicated_df.select(
        _user_key().alias("message_key"),
        json_text.serialize_event(schemas.EVENT_SCHEMAS[topic]).alias("message_value"),
        *_source_position(),
    )


def republish(landed_by_topic: Mapping[str, DataFrame], topics: Topics) -> None:
    """Republish landed tables to their topics to restore history that the broker has deleted."""
    send_tasks = [
        partial(topics.resend, topic, as_messages(df, topic))
        for topic, df in landed_by_topic.items()
    ]
    run_concurrently(topics.spark, *send_tasks)


def published_ids(topics: Topics) -> DataFrame:
    """Return the `event_id` of every decodable record in the two event topics."""
    records_df = union_all(topics.read(topic) for topic in schemas.EVENT_SCHEMAS)
    return (
        decode_json(records_df, "message_value", build_schema(event_id=TEXT))
        .select("event_id")
        .dropna()
    )


def triage_dead_letters(
    dead_letters_df: DataFrame,
    delivered_ids_df: DataFrame,
    max_bytes: int | None = None,
) -> DataFrame:
    """Return each dead letter with its event's `payload`, IDs, `error`, `target_topic` and `outcome`.

    The outcome is `unusable` if the event ID is missing, `delivered` if the event was already
    delivered, `too_large` if the payload exceeds `max_bytes`, `repeat` if it duplicates an earlier
    dead letter, and otherwise `replayed`, which marks it for replay.
    """
    envelope_schema = build_schema(original_event=_ROUTING_FIELDS, error=TEXT)
    raw_payload = F.nullif(
        F.regexp_extract("message_value", _OVERSIZED_PAYLOAD_PATTERN, 1), F.lit("")
    )
    payload = F.coalesce(
        raw_payload, F.get_json_object("message_value", "$.original_event")
    )
    decoded_df = decode_json(dead_letters_df, "message_value", envelope_schema).select(
        *LOG_ORDER,
        "message_value",
        "original_event.*",
        "error",
        payload.alias("payload"),
    )
    decoded_df = materialize(decoded_df, "dead-letters")
    has_id = F.col("event_id").isNotNull()
    log_position = F.struct(*LOG_ORDER)
    is_oversized = _exceeds_max_bytes("payload", max_bytes)
    first_positions = decoded_df.filter(has_id).groupBy("event_id")
    first_positions = first_positions.agg(
        F.min(F.when(~is_oversized, log_position)).alias("first"),
        F.count("*").alias("n"),
    )
    undelivered_df = anti_join_history(first_positions, delivered_ids_df, ["event_id"])
    outcome = first_match(
        [
            (~has_id, "unusable"),
            (F.isnull("n"), "delivered"),
            (is_oversized, "too_large"),
            (F.col("first") < log_position, "repeat"),
        ],
        default="replayed",
    )
    return (
        salted_join(decoded_df, undelivered_df, "event_id", LOG_ORDER, "left")
        .withColumns(
            {"outcome": outcome, "target_topic": F.when(has_id, _event_topic())}
        )
        .drop("first", "n")
    )


def replay_dead_letters(
    source: Topics, target: Topics, unusable_path: str, max_bytes: int | None = None
) -> DataFrame:
    """Replay undelivered dead-lettered events and return the `triage_dead_letters` result.

    Events already in `target` are skipped, so a rerun publishes no duplicates.
    """
    triaged_df = triage_dead_letters(
        source.read(DEAD_LETTER_TOPIC), published_ids(source), max_bytes
    )
    triaged_df = materialize(triaged_df, "triaged-letters")
    replayable_df = triaged_df.filter(F.col("outcome") == "replayed")
    messages_df = anti_join_history(
        replayable_df, published_ids(target), ["event_id"]
    ).select(
        F.col("target_topic").alias("topic"),
        _user_key().alias("message_key"),
        F.col("payload").alias("message_value"),
        *_source_position(),
    )
    unusable_df = triaged_df.filter(F.col("outcome") == "unusable")
    run_concurrently(
        source.spark,
        lambda: _send_routed(messages_df, schemas.EVENT_SCHEMAS, target.resend),
        lambda: store(
            unusable_df.select(*schemas.KAFKA_POSITION.names, "message_value"),
            unusable_path,
        ),
    )
    return triaged_df


def outbox_outcomes(published_topics: TopicFolder, triaged_df: DataFrame) -> DataFrame:
    """Return the delivery outcome of each `outbox_id` from the topic logs and triaged dead letters."""
    records_df = union_all(
        published_topics.read(topic) for topic in schemas.EVENT_SCHEMAS
    )
    sent_df = decode_json(records_df, "message_value", _ROUTING_FIELDS)
    combined_df = union_all(
        [sent_df, triaged_df.withColumnRenamed("message_value", "dead_letter")]
    )
    is_well_formed = ~F.col("error").eqNullSafe(_MALFORMED_ERROR)
    outcome = F.when(is_well_formed, F.coalesce("outcome", F.lit("sent"))).otherwise(
        "malformed"
    )
    return combined_df.select(
        F.col("kafka_offset").alias("outbox_id"),
        "event_id",
        F.when(is_well_formed, _event_topic()).alias("target_topic"),
        F.when(is_well_formed, _user_key()).alias("message_key"),
        outcome.alias("outcome"),
        "dead_letter",
    )


def _send_routed(
    messages_df: DataFrame,
    topics: Iterable[str],
    send: Callable[[str, DataFrame], None],
) -> None:
    def send_to_topic(topic: str) -> None:
        send(topic, messages_df.filter(F.col("topic") == topic).drop("topic"))

    run_concurrently(
        messages_df.sparkSession, *(partial(send_to_topic, topic) for topic in topics)
    )


def _exceeds_max_bytes(column_name: str, max_bytes: int | None) -> Column:
    return (F.octet_length(column_name) > F.lit(max_bytes)).eqNullSafe(True)


def _event_topic() -> Column:
    is_purchase = F.col("event_type") == schemas.PURCHASE_TYPE
    return F.when(is_purchase, PURCHASE_TOPIC).otherwise(ACTIVITY_TOPIC)


def _user_key() -> Column:
    return F.coalesce("user_id", F.lit(UNKNOWN_USER_KEY))


def _source_position() -> list[Column]:
    return [
        F.col(name).alias(alias)
        for name, alias in zip(schemas.KAFKA_POSITION.names, SOURCE_POSITION.names)
    ]
