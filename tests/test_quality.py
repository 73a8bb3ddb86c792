"""Tests for data quality checks, using small datasets with synthetic errors."""

import pytest

from retailflow import schemas
from retailflow.operators import summaries
from retailflow.quality import audits, constraints, duplicates, orders, validation
from retailflow.warehouse.model import DAILY_SALES
from tests.support import shop
from tests.support.compare import collect_sorted_tuples
from tests.support.shop import activity, line, purchase


def test_validation_routes_each_record_to_exactly_one_table(
    spark, dataset_of, tmp_path
):
    data = dataset_of(
        purchase(order_id="sound"),
        purchase(order_id="empty", items=[]),
        purchase(order_id="bare", items=None, payment=None),
        purchase(
            order_id="generous", items=[line(discount_pct=0.51), line(discount_pct=0.9)]
        ),
    )
    errors = validation.validate(
        data.landed_purchases(), validation.PURCHASE_RULES, str(tmp_path)
    )
    assert collect_sorted_tuples(errors, "field", "problem") == [
        ("items", "missing"),
        ("items.discount_pct", "invalid"),
        ("payment", "missing"),
    ]
    for table, expected in {
        "passing": ["empty", "sound"],
        "failing": ["bare", "generous"],
    }.items():
        stored = spark.read.parquet(f"{tmp_path}/{table}")
        assert collect_sorted_tuples(stored, "order_id") == list(zip(expected))


def test_order_total_tolerance_is_one_cent(dataset_of):
    data = dataset_of(
        *(purchase(order_total=total) for total in (19.99, 20.01, 20.02, None))
    )
    errors = orders.arithmetic_errors(data.landed_purchases())
    assert collect_sorted_tuples(errors, "rule_name", "stated", "expected") == [
        ("order_total", 20.02, 20.0)
    ]


def test_duplicates_conflict_when_same_value_is_in_different_fields(dataset_of):
    identical = activity(event_id="alike")
    conflicting = activity(event_id="moved")
    no_device = activity(event_id="no device", device=None)
    data = dataset_of(
        activity(event_id="single"),
        *[identical] * 3,
        conflicting | {"referrer": "tea"},
        conflicting | {"search_query": "tea"},
        no_device,
        no_device | {"device": dict.fromkeys(shop.DEVICE)},
    )
    deduplicated = duplicates.deduplicate_events(
        data.landed_activity(), schemas.ACTIVITY_EVENT
    )
    assert collect_sorted_tuples(
        deduplicated, "event_id", "referrer", "copies", "conflicting"
    ) == [
        ("alike", None, 3, False),
        ("moved", "tea", 2, True),
        ("no device", None, 2, True),
        ("single", None, 1, False),
    ]


def test_reports_extreme_amounts_without_rounding_expected_values(dataset_of):
    discounted_item = line(price=3000.0, quantity=1, discount_pct=0.333333333333)
    data = dataset_of(
        purchase(order_id="tax", tax=5e18),
        purchase(order_id="total", order_total=2e18),
        purchase(order_id="price", items=[line(price=2e16)]),
        purchase(order_id="thirds", items=[discounted_item]),
    )
    errors = orders.arithmetic_errors(data.landed_purchases())
    assert dict(collect_sorted_tuples(errors, "order_id", "expected")) == pytest.approx(
        {"tax": 5e18, "total": 20.0, "price": 3.6e16, "thirds": 2000.000000001},
        rel=1e-15,
    )


def test_detects_offset_gaps_per_partition(dataset_of):
    positions = [(0, 5), (0, 6), (0, 6), (0, 9), (1, 7), (1, 10**12)]
    data = dataset_of(
        *(activity(kafka_partition=p, kafka_offset=o) for p, o in positions)
    )
    columns = ("kafka_partition", "first_missing", "last_missing", "missing_count")
    assert collect_sorted_tuples(audits.lost_offsets(data.landed()), *columns) == [
        (0, 7, 8, 2),
        (1, 8, 10**12 - 1, 10**12 - 8),
    ]


def test_overlong_country_codes_violate_daily_sales_primary_key(dataset_of):
    data = dataset_of(
        *(
            purchase(geo=shop.GEO | {"country_code": code})
            for code in ("XA", "XAB", "XAC")
        ),
        purchase(order_id=None, items=[line(product_name="n" * 201), None, line()]),
    )
    violations = constraints.violations(
        data, DAILY_SALES.fit(summaries.daily_sales(data.purchases()))
    )
    assert collect_sorted_tuples(violations.drop("date")) == [
        ("daily_sales", "not_null", "country_code", 2),
        ("daily_sales", "primary_key", None, 2),
        ("dim_product", "not_null", "product_name", 1),
        ("fact_order_items", "not_null", "order_id", 2),
        ("fact_orders", "not_null", "order_id", 1),
    ]
