"""Tests for reports, using small datasets with hand-calculated expected values."""

import datetime as dt

from retailflow.operators import summaries
from retailflow.reports import finance, queries, sales, traffic
from tests.support.compare import collect_sorted_tuples
from tests.support.shop import activity, line, purchase

TODAY = dt.date(2025, 3, 20)
MINUTES_PER_DAY = 24 * 60


def test_trailing_window_includes_start_boundary_and_future_events(dataset_of):
    window_start = -7.5 * MINUTES_PER_DAY
    events = dataset_of(
        purchase(window_start - 1),
        purchase(window_start),
        purchase(30 * MINUTES_PER_DAY),
        purchase(status="failed"),
    )
    report = sales.payment_methods(events, TODAY)
    assert collect_sorted_tuples(report) == [
        ("credit_card", "USD", 3, 2, 1, 33.33, 40.0)
    ]


def test_multiple_checkouts_fan_out_channel_revenue_unless_deduplicated(dataset_of):
    referrers = ["email_campaign", "email_campaign", None]
    checkouts = [
        activity(n, "checkout_start", referrer=site) for n, site in enumerate(referrers)
    ]
    events = dataset_of(*checkouts, purchase(5), purchase(session_id="untracked"))
    assert collect_sorted_tuples(sales.device_channels(events, TODAY)) == [
        ("desktop", "direct", 1, 20.0, 20.0),
        ("desktop", "email", 1, 40.0, 20.0),
    ]
    assert collect_sorted_tuples(sales.device_channels_once(events, TODAY)) == [
        ("desktop", "direct", 1, 20.0, 20.0)
    ]


def test_funnel_step_is_null_without_rows_and_zero_without_sessions(dataset_of):
    events = dataset_of(
        activity(),
        *(
            activity(1, "product_view", session_id=session)
            for session in ("s1", "s1", "s2")
        ),
        activity(2, "add_to_cart", session_id=None),
    )
    assert collect_sorted_tuples(traffic.funnel(events, TODAY)) == [
        (TODAY, 1, 2, 0, None, 200.0, 0.0, None)
    ]


def test_growth_skips_days_without_sales_and_ignores_retries(dataset_of):
    retried = purchase(order_total=20.0)
    events = dataset_of(
        purchase(-3 * MINUTES_PER_DAY, order_total=30.0), retried, retried
    )
    growth = finance.revenue_growth(summaries.daily_sales(events.purchases()), TODAY)
    assert collect_sorted_tuples(growth) == [
        (dt.date(2025, 3, 17), 30.0, 1, None, None),
        (TODAY, 20.0, 1, 30.0, -33.33),
    ]


def test_order_size_buckets_report_revenue_share_per_currency(dataset_of):
    events = dataset_of(*(purchase(order_total=total) for total in (20.0, 30.0, 950.0)))
    assert collect_sorted_tuples(sales.order_sizes(events, TODAY)) == [
        ("USD", "small", 2, 50.0, 5.0, 11.1),
        ("USD", "whale", 1, 950.0, 95.0, 11.1),
    ]


def test_session_is_counted_in_each_referring_channel(dataset_of):
    events = dataset_of(
        activity(session_duration_sec=301, page_views_in_session=6),
        activity(referrer="email_campaign"),
        activity(session_id="s2", is_bounce=True),
        activity(session_id="s3", is_bounce=True),
        activity(session_id=None),
    )
    assert collect_sorted_tuples(traffic.channels(events, TODAY)) == [
        ("direct", 3, 1, 2, 33.33, 66.67),
        ("email", 1, 0, 0, 0.0, 0.0),
    ]


def test_top_customers_count_each_order_in_its_latest_state(spark, dataset_of):
    events = dataset_of(
        purchase(-3 * MINUTES_PER_DAY, order_total=10.005),
        purchase(0, "pending", order_id="settled", order_total=5.0),
        purchase(1, order_id="settled", order_total=30.0),
        purchase(-91 * MINUTES_PER_DAY, order_total=999.0),
        purchase(user_id="bob"),
        activity(0, user_segment="new"),
        activity(1, user_segment="vip"),
    )
    assert collect_sorted_tuples(queries.top_customers(spark, events.root)) == [
        ("ann", "vip", "XA", 2, 40.01, 20.005, dt.date(2025, 3, 17), TODAY, 3),
        ("bob", None, None, 1, 20.0, 20.0, TODAY, TODAY, 0),
    ]


def test_coupon_report_requires_more_than_five_distinct_orders(dataset_of):
    events = dataset_of(
        *(purchase(coupon_code="SAVE", subtotal=20.0) for _ in range(5)),
        purchase(coupon_code="SAVE", subtotal=0.0, discount_amount=5.0),
        *(purchase(coupon_code="RARE", order_id=f"o{n % 5}") for n in range(9)),
    )
    assert collect_sorted_tuples(sales.coupons(events, TODAY)) == [
        ("SAVE", 6, 2.5, 8.3, 120.0, 100.0)
    ]


def test_category_discounts_are_means_of_daily_means(spark, dataset_of):
    events = dataset_of(
        purchase(
            items=[
                line("P1"),
                line("P2"),
                line("P3", category="Toys", final_price=27.0),
            ]
        ),
        purchase(-MINUTES_PER_DAY, items=[line(discount_pct=0.4)]),
    )
    assert collect_sorted_tuples(queries.category_contribution(spark, events.root)) == [
        ("Kitchen", 54.0, 6, 66.67, 25.0),
        ("Toys", 27.0, 2, 33.33, 10.0),
    ]


def test_growth_and_revenue_share_handle_decimal_overflow(spark, dataset_of):
    events = dataset_of(
        purchase(-MINUTES_PER_DAY, order_total=2e30), purchase(order_total=3e30)
    )
    growth = queries.daily_revenue_growth(spark, events.root)
    assert collect_sorted_tuples(growth, "daily_revenue", "revenue_growth_pct") == [
        (2e30, None),
        (3e30, 50.0),
    ]
    assert collect_sorted_tuples(
        sales.order_sizes(events, TODAY), "revenue_share_pct"
    ) == [(100.0,)]
