"""End-to-end tests from landing to summaries on two synthetic orders and three activity events."""

import datetime as dt

import pytest

from retailflow.operators import summaries
from retailflow.streaming import windows
from tests.support import shop
from tests.support.compare import collect_sorted_tuples
from tests.support.shop import activity, line, purchase


def at(minute: int, second: int = 0, microsecond: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 15, 14, minute, second, microsecond)


@pytest.fixture
def events(dataset_of):
    def make_fields(
        event_ts: dt.datetime, country: str, currency: str | None = None
    ) -> dict:
        geo = shop.GEO | {"country_code": country}
        payment_fields = (
            {"payment": shop.PAYMENT | {"currency": currency}} if currency else {}
        )
        return {
            "timestamp": f"{event_ts.isoformat()}+00:00",
            "geo": geo,
        } | payment_fields

    high_value_session = {"session_duration_sec": 400, "page_views_in_session": 8}
    return dataset_of(
        purchase(
            **make_fields(at(31, 55, 223456), "US", "USD"),
            items=[
                line("P001", category="Electronics", quantity=1, final_price=134.99),
                line("P009", category="Sports", quantity=2, final_price=91.98),
            ],
            **{
                "item_count": 3,
                "subtotal": 226.97,
                "discount_amount": 22.7,
                "order_total": 232.69,
            },
        ),
        purchase(
            **make_fields(at(33, 22, 887654), "DE", "EUR"),
            items=[
                line("P002", category="Electronics", quantity=1, final_price=849.99)
            ],
            **{
                "item_count": 1,
                "subtotal": 849.99,
                "discount_amount": 150,
                "order_total": 776.49,
            },
        ),
        activity(
            0,
            "product_view",
            **make_fields(at(22), "US"),
            **high_value_session,
            referrer="google.example",
        ),
        activity(
            0, "search", **make_fields(at(23), "GB"), referrer="instagram.example"
        ),
        activity(0, "add_to_cart", **make_fields(at(29), "US"), **high_value_session),
    )


def test_enriched_rows(events):
    assert collect_sorted_tuples(
        events.purchases(), "event_ts", "effective_discount_pct", "order_size"
    ) == [
        (at(31, 55, 223456), pytest.approx(0.100013217605851, rel=1e-14), "large"),
        (at(33, 22, 887654), pytest.approx(0.17647266438428688, rel=1e-14), "whale"),
    ]
    assert set(
        collect_sorted_tuples(events.purchases(), "year", "month", "day", "hour")
    ) == {(2024, 3, 15, 14)}
    assert collect_sorted_tuples(events.order_items(), "product_id") == [
        ("P001",),
        ("P002",),
        ("P009",),
    ]
    assert collect_sorted_tuples(
        events.activity(), "event_ts", "channel", "is_high_value_session"
    ) == [
        (at(22), "organic_search", True),
        (at(23), "social", False),
        (at(29), "direct", True),
    ]


def test_summaries_and_windows(events):
    categories_df = summaries.category_performance(events.order_items())
    revenue_by_category = dict(
        collect_sorted_tuples(categories_df, "category", "revenue")
    )
    assert revenue_by_category == {"Electronics": 984.98, "Sports": 91.98}
    assert collect_sorted_tuples(windows.SALES.compute(events.purchases())) == [
        (at(30), at(35), "DE", "EUR", 1, 776.49, 776.49, 1, 1),
        (at(30), at(35), "US", "USD", 1, 232.69, 232.69, 3, 1),
    ]
    funnel_df = windows.FUNNEL.compute(events.activity())
    assert (
        collect_sorted_tuples(funnel_df, "window_start", "event_count", "bounce_count")
        == [(at(20), 1, 0)] * 3
    )
