"""Enrich landed events using row-level transformations that work in both batch and streaming.

Column expressions are cached because nearly every job uses them and building each one takes
several JVM calls.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions import clock, labels
from retailflow.functions.columns import evaluate_once

# Flattened column name -> nested source field.
_PLACE = {name: f"geo.{name}" for name in schemas.LOCATION.names}
_CLIENT = {name: f"device.{name}" for name in ("device_type", "os", "browser")}
_PAYMENT = {
    "payment_method": "payment.method",
    "payment_status": "payment.status",
    "payment_currency": "payment.currency",
    "transaction_id": "payment.transaction_id",
}
_LINE = {name: f"line.{name}" for name in schemas.PRODUCT.names} | {
    "unit_price": "line.price",
    "quantity": "line.quantity",
    "discount_pct": "line.discount_pct",
    "item_revenue": "line.final_price",
}


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_ts` and its UTC calendar columns, all null if `timestamp` cannot be parsed."""
    return events.withColumn("event_ts", _event_time()).withColumns(_calendar_columns())


def process_activity(landed: DataFrame) -> DataFrame:
    """Flatten each landed activity row and add its event time, channel and high-value flag."""
    enriched = with_event_time(landed.withColumns(_activity_columns()))
    return enriched.selectExpr(*schemas.PROCESSED_ACTIVITY.names)


def process_purchases(landed: DataFrame) -> DataFrame:
    """Flatten each landed purchase row and add its event time, discount ratio and size class."""
    enriched = with_event_time(landed.withColumns(_purchase_columns()))
    return enriched.selectExpr(*schemas.PROCESSED_PURCHASE.names)


def order_lines(purchases: DataFrame) -> DataFrame:
    """Explode `items` into one row per order line, with the order's columns and a `line_index`.

    A null element produces null line fields; an order without items produces no rows. Order-level
    amounts are repeated on each line and must not be summed at this grain.
    """
    order_columns = [name for name in purchases.columns if name != "items"]
    line_columns = [f"{path} AS {name}" for name, path in _LINE.items()]
    lines = purchases.select("*", F.posexplode("items").alias("line_index", "line"))
    return lines.selectExpr(*order_columns, *line_columns, "line_index")


@cache
def _event_time() -> Column:
    return evaluate_once(clock.parse_timestamp("timestamp"))


@cache
def _calendar_columns() -> dict[str, Column]:
    event_date = clock.utc_date("event_ts")
    return {
        "year": F.year(event_date),
        "month": F.month(event_date),
        "day": F.dayofmonth(event_date),
        "hour": clock.utc_hour("event_ts"),
        "date": event_date,
    }


@cache
def _activity_columns() -> dict[str, Column]:
    return _columns_from_paths(_CLIENT | _PLACE) | {
        "channel": labels.traffic_channel("referrer"),
        "is_high_value_session": labels.is_high_value(
            "session_duration_sec", "page_views_in_session", "is_bounce"
        ),
    }


@cache
def _purchase_columns() -> dict[str, Column]:
    return _columns_from_paths(_PAYMENT | _CLIENT | _PLACE) | {
        "effective_discount_pct": labels.discount_ratio("discount_amount", "subtotal"),
        "order_size": labels.order_size("order_total"),
    }


def _columns_from_paths(field_paths: dict[str, str]) -> dict[str, Column]:
    return {name: F.col(path) for name, path in field_paths.items()}
