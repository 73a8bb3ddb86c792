"""Builders for test events and datasets. All people, orders and payments are synthetic."""

import datetime as dt
import itertools
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailflow import schemas

NOON = dt.datetime(2025, 3, 20, 12)
# Timestamps sent by clients whose clock was never set.
SENTINEL_TIMESTAMPS = (
    "0001-01-01T00:00:00",
    "1970-01-01T00:00:00Z",
    "9999-12-31T23:50:00",
)

TABLE_SCHEMAS = {
    "user_activity": schemas.LANDED_ACTIVITY,
    "purchases": schemas.LANDED_PURCHASE,
    "activity_topic": schemas.TOPIC_RECORD,
    "purchase_topic": schemas.TOPIC_RECORD,
    "dead_letter_topic": schemas.TOPIC_RECORD,
    "event_outbox": schemas.OUTBOX,
    "export_files": schemas.EXPORT_FILE,
    "user_accounts": schemas.USER_ACCOUNT,
    "product_catalog": schemas.CATALOG_PRODUCT,
    "chargebacks": schemas.CHARGEBACK,
}

DEVICE = {
    "device_type": "desktop",
    "os": "Linux",
    "browser": "Firefox",
    "app_version": "1.0",
    "screen_resolution": "800x600",
}
GEO = {
    "country": "Arcadia",
    "country_code": "XA",
    "city": "Oldtown",
    "state": "OLD",
    "latitude": 1.5,
    "longitude": -2.5,
    "timezone": "UTC",
}
PAYMENT = {
    "method": "credit_card",
    "provider": "Testbank",
    "last_four": "0000",
    "transaction_id": "t-1",
    "currency": "USD",
    "status": "success",
}

_id_counter = itertools.count(1)


def at(minutes: float = 0) -> dt.datetime:
    """Return the UTC timestamp `minutes` after noon on the test day."""
    return NOON + dt.timedelta(minutes=minutes)


def activity(minutes: float = 0, event_type: str = "page_view", **fields) -> dict:
    """Build a valid activity event with a unique ID; `fields` override the defaults."""
    return {
        **_make_event_header(minutes, event_type),
        "anonymous": False,
        "user_segment": "returning",
        "account_age_days": 40,
        "page_url": "https://shop.example/",
        "referrer": None,
        "search_query": None,
        "product_id": None,
        "category": None,
        "session_duration_sec": 60,
        "page_views_in_session": 2,
        "is_bounce": False,
        "device": DEVICE,
        "geo": GEO,
        "ab_test_variant": "control",
    } | fields


def line(product_id: str = "P1", **fields) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Teapot",
        "category": "Kitchen",
        "subcategory": "Tea",
        "brand": "Potter",
        "sku": "K-1",
        "price": 10.0,
        "quantity": 2,
        "discount_pct": 0.1,
        "final_price": 18.0,
    } | fields


def purchase(minutes: float = 0, status: str = "success", **fields) -> dict:
    """Build a valid purchase event whose amounts reconcile; `fields` override the defaults."""
    return {
        **_make_event_header(minutes, "purchase"),
        "order_id": f"order-{next(_id_counter)}",
        "items": [line()],
        "item_count": 2,
        "subtotal": 18.0,
        "tax": 1.0,
        "shipping_cost": 3.0,
        "discount_amount": 2.0,
        "order_total": 20.0,
        "coupon_code": None,
        "shipping_method": "standard",
        "estimated_delivery_days": 3,
        "warehouse_id": "W1",
        "is_gift": False,
        "payment": PAYMENT | {"status": status},
        "device": DEVICE,
        "geo": GEO,
        "customer_order_count": 1,
        "customer_total_spend": 20.0,
    } | fields


def landed(events: Iterable[dict]) -> list[dict]:
    """Add Kafka metadata with increasing offsets; values already on an event take precedence."""
    return [
        {
            "kafka_offset": next(_id_counter),
            "kafka_partition": 0,
            "kafka_timestamp": NOON,
        }
        | event
        for event in events
    ]


def make_topic_records(values: Iterable[dict | str | None]) -> list[dict]:
    """Build Kafka topic records from event dicts or raw message strings."""
    payloads = (
        json.dumps(value) if isinstance(value, dict) else value for value in values
    )
    return landed(
        {"message_key": "key", "message_value": payload} for payload in payloads
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset, creating empty tables for any that are not provided."""
    return append_to_dataset(folder, **(dict.fromkeys(TABLE_SCHEMAS, []) | tables))


def append_to_dataset(folder: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the given tables in a dataset."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(arrow_table, table_dir / f"part-{next(_id_counter):08}.parquet")
    return str(folder)


def _make_event_header(minutes: float, event_type: str) -> dict:
    return {
        "event_id": f"event-{next(_id_counter)}",
        "event_type": event_type,
        "timestamp": f"{at(minutes).isoformat()}Z",
        "user_id": "ann",
        "session_id": "s1",
    }
