"""Schemas for events, Kafka records and the lake's event tables, plus allowed enum values."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*parts: StructType, **fields: DataType) -> StructType:
    """Concatenate the schemas in `parts` and append `fields` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


# Raw event payloads sent by the shop's client applications.

DEVICE = build_schema(
    device_type=TEXT, os=TEXT, browser=TEXT, app_version=TEXT, screen_resolution=TEXT
)

GEO = build_schema(
    country=TEXT,
    country_code=TEXT,
    city=TEXT,
    state=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=TEXT,
)

PRODUCT = build_schema(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    sku=TEXT,
)

LINE = build_schema(
    PRODUCT, price=DOUBLE, quantity=INT, discount_pct=DOUBLE, final_price=DOUBLE
)

PAYMENT = build_schema(
    method=TEXT,
    provider=TEXT,
    last_four=TEXT,
    transaction_id=TEXT,
    currency=TEXT,
    status=TEXT,
)

EVENT_HEADER = build_schema(
    event_id=TEXT, event_type=TEXT, timestamp=TEXT, user_id=TEXT, session_id=TEXT
)

ACTIVITY_EVENT = build_schema(
    EVENT_HEADER,
    anonymous=BOOLEAN,
    user_segment=TEXT,
    account_age_days=INT,
    page_url=TEXT,
    referrer=TEXT,
    search_query=TEXT,
    product_id=TEXT,
    category=TEXT,
    session_duration_sec=INT,
    page_views_in_session=INT,
    is_bounce=BOOLEAN,
    device=DEVICE,
    geo=GEO,
    ab_test_variant=TEXT,
)

PURCHASE_EVENT = build_schema(
    EVENT_HEADER,
    order_id=TEXT,
    items=ArrayType(LINE),
    item_count=INT,
    subtotal=DOUBLE,
    tax=DOUBLE,
    shipping_cost=DOUBLE,
    discount_amount=DOUBLE,
    order_total=DOUBLE,
    coupon_code=TEXT,
    shipping_method=TEXT,
    estimated_delivery_days=INT,
    warehouse_id=TEXT,
    is_gift=BOOLEAN,
    payment=PAYMENT,
    device=DEVICE,
    geo=GEO,
    customer_order_count=INT,
    customer_total_spend=DOUBLE,
)

# Allowed values for each enum field.
ACTIVITY_TYPES = (
    "page_view",
    "product_view",
    "search",
    "add_to_cart",
    "remove_from_cart",
    "wishlist_add",
    "checkout_start",
)
PURCHASE_TYPE = "purchase"
USER_SEGMENTS = ("new", "returning", "vip", "at_risk")
TEST_VARIANTS = ("control", "variant_a", "variant_b")
DEVICE_TYPES = ("mobile", "desktop", "tablet")
SHIPPING_METHODS = ("standard", "express", "overnight", "pickup")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "upi", "wallet")
PAYMENT_STATUSES = ("success", "pending", "failed")

# The activity types that lead to a purchase, in funnel order.
FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout_start")

# Kafka topics and record schemas.

ACTIVITY_TOPIC = "user_activity"
PURCHASE_TOPIC = "purchases"
DEAD_LETTER_TOPIC = "dlq"
EVENT_SCHEMAS = {ACTIVITY_TOPIC: ACTIVITY_EVENT, PURCHASE_TOPIC: PURCHASE_EVENT}

KAFKA_POSITION = build_schema(kafka_partition=INT, kafka_offset=BIGINT)
KAFKA_METADATA = build_schema(
    kafka_offset=BIGINT, kafka_partition=INT, kafka_timestamp=TIMESTAMP
)
TOPIC_RECORD = build_schema(KAFKA_METADATA, message_key=TEXT, message_value=TEXT)

# Non-Kafka inputs.

OUTBOX = build_schema(outbox_id=BIGINT, queued_at=TIMESTAMP, payload=TEXT)
EXPORT_FILE = build_schema(file_name=TEXT, file_text=TEXT)
USER_ACCOUNT = build_schema(
    user_id=TEXT, user_segment=TEXT, account_age_days=INT, country_code=TEXT, city=TEXT
)
CATALOG_PRODUCT = build_schema(
    PRODUCT, base_price=DecimalType(10, 2), created_at=TIMESTAMP, updated_at=TIMESTAMP
)
CHARGEBACK = build_schema(
    chargeback_id=BIGINT,
    opened_at=TIMESTAMP,
    order_id=TEXT,
    transaction_id=TEXT,
    reason=TEXT,
)

# Event tables. Landed rows are decoded but not cleaned; processed rows are enriched and flattened.

CALENDAR = build_schema(year=INT, month=INT, day=INT, hour=INT, date=DATE)
EVENT_TIME = build_schema(build_schema(event_ts=TIMESTAMP), CALENDAR)
LOCATION = select_fields(GEO, "country", "country_code", "city")

LANDED_ACTIVITY = build_schema(KAFKA_METADATA, ACTIVITY_EVENT)
LANDED_PURCHASE = build_schema(KAFKA_METADATA, PURCHASE_EVENT)

PROCESSED_ACTIVITY = build_schema(
    KAFKA_POSITION,
    drop_fields(ACTIVITY_EVENT, "timestamp", "device", "geo"),
    EVENT_TIME,
    build_schema(channel=TEXT, is_high_value_session=BOOLEAN),
    select_fields(DEVICE, "device_type", "os", "browser"),
    LOCATION,
)

PROCESSED_PURCHASE = build_schema(
    KAFKA_POSITION,
    drop_fields(PURCHASE_EVENT, "timestamp", "payment", "device", "geo"),
    EVENT_TIME,
    build_schema(
        effective_discount_pct=DOUBLE,
        order_size=TEXT,
        payment_method=TEXT,
        payment_status=TEXT,
        payment_currency=TEXT,
        transaction_id=TEXT,
        device_type=TEXT,
    ),
    LOCATION,
)

PROCESSED_LINE = build_schema(
    drop_fields(PROCESSED_PURCHASE, "items"),
    PRODUCT,
    unit_price=DOUBLE,
    quantity=INT,
    discount_pct=DOUBLE,
    item_revenue=DOUBLE,
    line_index=INT,
)
