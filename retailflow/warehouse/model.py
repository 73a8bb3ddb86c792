"""Definitions of the nine warehouse tables, and helpers that conform rows to their schemas."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from retailflow import schemas
from retailflow.operators import summaries
from retailflow.operators.dedupe import EVENT_ORDER, LOG_ORDER
from retailflow.schemas import (
    BIGINT,
    DATE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    SMALLINT,
    TEXT,
    build_schema,
)

# Warehouse string columns, grouped by maximum length in characters.
_COLUMNS_BY_WIDTH = {
    2: ["country_code"],
    3: ["payment_currency"],
    10: ["day_name"],
    12: ["month_name"],
    20: ["product_id", "device_type", "payment_status", "order_size"],
    30: ["os", "payment_method", "warehouse_id"],
    50: [
        "event_id",
        "event_type",
        "order_id",
        "user_segment",
        "sku",
        "coupon_code",
        "shipping_method",
        "browser",
        "channel",
        "ab_test_variant",
    ],
    100: [
        "user_id",
        "session_id",
        "category",
        "subcategory",
        "brand",
        "city",
        "transaction_id",
    ],
    200: ["product_name"],
    500: ["page_url", "referrer", "search_query"],
}
TEXT_WIDTHS = {
    name: width for width, names in _COLUMNS_BY_WIDTH.items() for name in names
}

PRICE_TYPE = DecimalType(10, 2)
ORDER_AMOUNT_TYPE = DecimalType(12, 2)
REVENUE_TYPE = DecimalType(14, 2)
RATIO_TYPE = DecimalType(5, 4)


def null_oversized_strings(
    df: DataFrame, only: Collection[str] = TEXT_WIDTHS.keys()
) -> DataFrame:
    """Null strings that exceed their column width. Truncating could make distinct IDs collide."""
    sanitized_cols = {
        name: F.expr(f"if(length({name}) <= {TEXT_WIDTHS[name]}, {name}, null)")
        for name in df.columns
        if name in only
    }
    return df.withColumns(sanitized_cols)


@dataclass(frozen=True)
class TableModel:
    """A warehouse table, partitioned by `day_column` or otherwise hashed into `buckets` by key.

    Merges rewrite whole partitions. A large partition is still written by many tasks.

    `chosen_by` lists the ordering columns used to select one event per key. They are stored in an
    `origin` struct hidden from readers, so merges can resolve conflicts without the earlier events.
    """

    name: str
    schema: StructType
    primary_key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    chosen_by: Sequence[str] = ()
    day_column: str | None = None
    buckets: int | None = None
    sort_by: Sequence[str] = ()

    @property
    def stored_schema(self) -> StructType:
        origin_schema = schemas.select_fields(schemas.PROCESSED_LINE, *self.chosen_by)
        return (
            build_schema(self.schema, origin=origin_schema)
            if self.chosen_by
            else self.schema
        )

    def with_origin(self, events: DataFrame) -> DataFrame:
        return (
            events.withColumn("origin", F.struct(*self.chosen_by))
            if self.chosen_by
            else events
        )

    def fit(self, df: DataFrame) -> DataFrame:
        """Conform rows to this table's schema, nulling oversized values and failed casts."""
        cast_exprs = (
            f"try_cast({field.name} as {field.dataType.simpleString()}) as {field.name}"
            for field in self.stored_schema
        )
        return null_oversized_strings(self.with_origin(df).selectExpr(*cast_exprs))


def declaration(field: StructField) -> str:
    """Return the column's DDL definition for the catalog."""
    width = TEXT_WIDTHS.get(field.name)
    return f"{field.name} {f'varchar({width})' if width else field.dataType.simpleString()}"


DIM_PRODUCT = TableModel(
    "dim_product",
    schemas.CATALOG_PRODUCT,
    primary_key=["product_id"],
    not_null=["product_id", "product_name"],
    chosen_by=[*EVENT_ORDER, "line_index"],
    buckets=4,
    sort_by=["category", "subcategory"],
)

DIM_USER = TableModel(
    "dim_user",
    schemas.USER_ACCOUNT,
    primary_key=["user_id"],
    not_null=["user_id"],
    chosen_by=EVENT_ORDER,
    buckets=16,
    sort_by=["user_id"],
)

DIM_DATE = TableModel(
    "dim_date",
    build_schema(
        date_key=INT,
        full_date=DATE,
        year=SMALLINT,
        quarter=SMALLINT,
        month=SMALLINT,
        month_name=TEXT,
        week_of_year=SMALLINT,
        day_of_month=SMALLINT,
        day_of_week=SMALLINT,
        day_name=TEXT,
        is_weekend=BOOLEAN,
    ),
    primary_key=["date_key"],
    not_null=["date_key", "full_date"],
    sort_by=["full_date"],
)

FACT_ORDERS = TableModel(
    "fact_orders",
    build_schema(
        order_id=TEXT,
        event_id=TEXT,
        user_id=TEXT,
        session_id=TEXT,
        order_date=DATE,
        date_key=INT,
        item_count=INT,
        subtotal=ORDER_AMOUNT_TYPE,
        tax=PRICE_TYPE,
        shipping_cost=PRICE_TYPE,
        discount_amount=PRICE_TYPE,
        order_total=ORDER_AMOUNT_TYPE,
        coupon_code=TEXT,
        shipping_method=TEXT,
        warehouse_id=TEXT,
        is_gift=BOOLEAN,
        payment_method=TEXT,
        payment_status=TEXT,
        payment_currency=TEXT,
        transaction_id=TEXT,
        device_type=TEXT,
        country_code=TEXT,
        city=TEXT,
        order_size=TEXT,
        customer_order_count=INT,
        customer_total_spend=REVENUE_TYPE,
        created_at=TIMESTAMP,
    ),
    primary_key=["order_id"],
    not_null=["order_id", "event_id"],
    chosen_by=EVENT_ORDER,
    day_column="order_date",
    sort_by=["payment_status"],
)

FACT_ORDER_ITEMS = TableModel(
    "fact_order_items",
    build_schema(
        item_surrogate_key=BIGINT,
        order_id=TEXT,
        user_id=TEXT,
        order_date=DATE,
        date_key=INT,
        product_id=TEXT,
        sku=TEXT,
        category=TEXT,
        subcategory=TEXT,
        brand=TEXT,
        unit_price=PRICE_TYPE,
        quantity=INT,
        discount_pct=RATIO_TYPE,
        item_revenue=ORDER_AMOUNT_TYPE,
        payment_status=TEXT,
        country_code=TEXT,
    ),
    primary_key=["item_surrogate_key"],
    not_null=["order_id"],
    day_column="order_date",
    sort_by=["category"],
)

FACT_USER_ACTIVITY = TableModel(
    "fact_user_activity",
    build_schema(
        event_id=TEXT,
        event_type=TEXT,
        event_ts=TIMESTAMP,
        date_key=INT,
        user_id=TEXT,
        session_id=TEXT,
        anonymous=BOOLEAN,
        user_segment=TEXT,
        page_url=TEXT,
        referrer=TEXT,
        search_query=TEXT,
        product_id=TEXT,
        category=TEXT,
        session_duration_sec=INT,
        page_views_in_session=INT,
        is_bounce=BOOLEAN,
        is_high_value_session=BOOLEAN,
        channel=TEXT,
        device_type=TEXT,
        os=TEXT,
        browser=TEXT,
        country_code=TEXT,
        city=TEXT,
        ab_test_variant=TEXT,
    ),
    primary_key=["event_id"],
    not_null=["event_id"],
    chosen_by=LOG_ORDER,
    day_column="date_key",
    sort_by=["event_ts", "event_type"],
)


def _build_summary_model(
    name: str,
    curated_schema: StructType,
    key: Sequence[str] = (),
    **decimal_types: DecimalType,
) -> TableModel:
    """Build a curated summary's table model, mapping counts to ints and doubles to `decimal_types`."""
    column_types = {
        field.name: INT if field.dataType == BIGINT else field.dataType
        for field in curated_schema
    }
    schema = build_schema(**(column_types | decimal_types))
    return TableModel(
        name, schema, key, key, day_column="date", sort_by=[curated_schema.names[1]]
    )


DAILY_SALES = _build_summary_model(
    "daily_sales",
    summaries.DAILY_SALES,
    key=["date", "country_code", "payment_currency"],
    gross_revenue=REVENUE_TYPE,
    total_discounts=REVENUE_TYPE,
    net_revenue=REVENUE_TYPE,
    avg_order_value=PRICE_TYPE,
)
CATEGORY_PERFORMANCE = _build_summary_model(
    "category_performance",
    summaries.CATEGORY_PERFORMANCE,
    revenue=REVENUE_TYPE,
    avg_discount_pct=RATIO_TYPE,
)
FUNNEL_METRICS = _build_summary_model(
    "funnel_metrics",
    summaries.FUNNEL_METRICS,
    avg_session_sec=DecimalType(10, 2),
    bounce_rate=RATIO_TYPE,
)

STAR_TABLES = (
    DIM_PRODUCT,
    DIM_USER,
    DIM_DATE,
    FACT_ORDERS,
    FACT_ORDER_ITEMS,
    FACT_USER_ACTIVITY,
)
SUMMARY_TABLES = (DAILY_SALES, CATEGORY_PERFORMANCE, FUNNEL_METRICS)
ALL_TABLES = STAR_TABLES + SUMMARY_TABLES
