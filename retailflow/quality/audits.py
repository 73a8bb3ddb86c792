"""Multi-table audits that label each result row with its source table.

`landed` maps each event topic to its landed table, as returned by `Dataset.landed` or `Lake.landed`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import union_labelled
from retailflow.operators.summaries import EVENT_KEY, LINE_KEY
from retailflow.quality import delivery, duplicates
from retailflow.schemas import ACTIVITY_TOPIC, EVENT_SCHEMAS, PURCHASE_TOPIC
from retailflow.sources.dataset import EventTables
from retailflow.sources.topics import Topics


def event_ids(events: EventTables) -> DataFrame:
    """Count rows, null event IDs and duplicates per processed table and day."""
    counts = {
        "user_activity": duplicates.count_duplicates(events.activity(), EVENT_KEY),
        "purchases": duplicates.count_duplicates(events.purchases(), EVENT_KEY),
        "order_items": duplicates.count_duplicates(events.order_items(), LINE_KEY),
    }
    return union_labelled("table_name", counts)


def fact_keys(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate IDs that would violate fact table primary keys, with the cause."""
    conflicts = {
        "fact_orders": duplicates.key_conflicts(landed[PURCHASE_TOPIC], "order_id"),
        "fact_user_activity": duplicates.key_conflicts(
            landed[ACTIVITY_TOPIC], "event_id"
        ),
    }
    return union_labelled("table_name", conflicts)


def unknown_ids(
    events: EventTables, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Find product and signed-in user IDs in events that have no matching dimension row."""
    activity = events.activity()
    orphans_by_relation = {
        "line_product": delivery.find_orphan_keys(
            events.order_items(), products, "product_id"
        ),
        "activity_product": delivery.find_orphan_keys(activity, products, "product_id"),
        "order_user": delivery.find_orphan_keys(events.purchases(), users, "user_id"),
        "activity_user": delivery.find_orphan_keys(
            activity.filter(~F.col("anonymous")), users, "user_id"
        ),
    }
    return union_labelled("relation", orphans_by_relation)


def lost_offsets(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Find Kafka offset gaps in the landed tables."""
    gaps = {topic: delivery.offset_gaps(df) for topic, df in landed.items()}
    return union_labelled("table_name", gaps)


def send_delays(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the delay from event time to send time per landed table and day."""
    delays = {topic: delivery.arrival_delays(df) for topic, df in landed.items()}
    return union_labelled("table_name", delays)


def payload_fields(topics: Topics) -> DataFrame:
    """List the fields and JSON types in both event topics, including fields not in the schema."""
    fields = {
        topic: delivery.detect_schema_drift(topics.read(topic), schema)
        for topic, schema in EVENT_SCHEMAS.items()
    }
    return union_labelled("topic", fields)
