"""Tests for behavior analyses on small datasets with hand-computed expected results."""

import datetime as dt

import pytest

from retailflow.behavior import audience, products, sessions, statistics
from tests.support.compare import collect_sorted_tuples
from tests.support.shop import activity, at, line, purchase

MINUTES_PER_DAY = 24 * 60


def test_last_touch_attribution_uses_inclusive_seven_day_window(dataset_of):
    dataset = dataset_of(
        purchase(-1, order_id="before"),
        activity(0, referrer="email_campaign"),
        purchase(0, order_id="at once"),
        activity(5, referrer=None),
        purchase(7 * MINUTES_PER_DAY, order_id="last minute"),
        purchase(7 * MINUTES_PER_DAY + 1, order_id="too late"),
    )
    attributed_df = sessions.last_touch_attribution(
        dataset.activity(), dataset.purchases()
    )
    assert dict(collect_sorted_tuples(attributed_df, "order_id", "channel")) == {
        "before": "direct",
        "at once": "email",
        "last minute": "email",
        "too late": "direct",
    }


def test_funnel_counts_only_in_order_steps_across_days(dataset_of):
    def make_session_events(session_id: str, **step_minutes: int) -> list[dict]:
        steps = [
            activity(minute, step, session_id=session_id)
            for step, minute in step_minutes.items()
        ]
        return [*steps, purchase(2 * MINUTES_PER_DAY, session_id=session_id)]

    dataset = dataset_of(
        *make_session_events(
            "slow",
            page_view=0,
            product_view=0,
            add_to_cart=50,
            checkout_start=MINUTES_PER_DAY,
        ),
        *make_session_events(
            "hasty", page_view=0, add_to_cart=1, product_view=2, checkout_start=3
        ),
        *make_session_events("unseen", product_view=0),
    )
    funnel_df = sessions.ordered_funnel(dataset.activity(), dataset.purchases())
    assert collect_sorted_tuples(funnel_df) == [(dt.date(2025, 3, 20), 2, 2, 1, 1, 1)]


def test_cart_item_is_abandoned_unless_removed_or_purchased_within_one_day(dataset_of):
    product_ids = ("bought", "bought too late", "removed", "unpaid")
    dataset = dataset_of(
        *(
            activity(0, "add_to_cart", product_id=product_id)
            for product_id in product_ids
        ),
        activity(1, "remove_from_cart", product_id="removed"),
        purchase(2, "failed", items=[line("unpaid")]),
        purchase(MINUTES_PER_DAY, session_id="later", items=[line("bought")]),
        purchase(MINUTES_PER_DAY + 1, items=[line("bought too late")]),
    )
    abandoned_df = products.abandoned_products(
        dataset.activity(), dataset.purchases(), dataset.products()
    )
    assert collect_sorted_tuples(abandoned_df, "product_id") == [
        ("bought too late",),
        ("unpaid",),
    ]


def test_weekly_active_users_uses_rolling_seven_day_window(dataset_of):
    dataset = dataset_of(
        activity(0),
        activity(8 * MINUTES_PER_DAY),
        activity(8 * MINUTES_PER_DAY, user_id="bob"),
    )
    daily_rows = audience.active_users(dataset.activity()).orderBy("date").collect()
    assert [row.weekly_users for row in daily_rows] == [1] * 7 + [0, 2]
    assert [row.new_users for row in daily_rows] == [1] + [0] * 7 + [1]


def test_session_summary_uses_first_channel_last_user_and_deduplicated_purchases(
    dataset_of,
):
    paid_purchase = purchase(9)
    dataset = dataset_of(
        activity(5, "add_to_cart", session_duration_sec=301, page_views_in_session=6),
        activity(1, user_id="guest", referrer="https://google.example"),
        *(
            paid_purchase,
            paid_purchase,
            purchase(10, order_total=5.5),
            purchase(11, "failed"),
        ),
    )
    assert collect_sorted_tuples(
        sessions.session_summaries(dataset.activity(), dataset.purchases())
    ) == [("s1", "ann", at(1), at(5), "organic_search", 2, 1, True, 2, 25.5)]


def test_search_conversion_ignores_events_before_the_search(dataset_of):
    dataset = dataset_of(
        activity(0, "search", search_query=" Tea \t POT"),
        activity(1, "add_to_cart"),
        activity(2, "search", search_query="kettle"),
        purchase(2),
        activity(0, "search", search_query="tea pot", session_id="s2"),
        activity(0, "search", search_query=" "),
    )
    assert collect_sorted_tuples(
        sessions.search_conversion(dataset.activity(), dataset.purchases())
    ) == [
        ("kettle", 1, 1, 0, 1),
        ("tea pot", 2, 2, 1, 1),
    ]


def test_cohorts_start_on_monday_of_first_paid_order_week(dataset_of):
    dataset = dataset_of(
        purchase(-30 * MINUTES_PER_DAY, "failed"),
        purchase(-4 * MINUTES_PER_DAY),
        purchase(-10 * MINUTES_PER_DAY, user_id="bob"),
        purchase(-3 * MINUTES_PER_DAY),
        purchase(0),
    )
    assert collect_sorted_tuples(audience.weekly_retention(dataset.purchases())) == [
        (dt.date(2025, 3, 10), 0, 2, 2, 2, 1.0),
        (dt.date(2025, 3, 10), 1, 2, 1, 2, 0.5),
    ]


def test_ab_test_excludes_users_exposed_to_both_variants(dataset_of):
    def make_variant_events(variant: str, conversions: int) -> list[dict]:
        event_types = ["add_to_cart"] * conversions + ["page_view"] * (9 - conversions)
        user_ids = [*(f"{variant}{n}" for n in range(8)), "saw both"]
        return [
            activity(0, e, user_id=u, ab_test_variant=variant)
            for e, u in zip(event_types, user_ids)
        ]

    dataset = dataset_of(
        *make_variant_events("control", 2), *make_variant_events("variant_a", 6)
    )
    assert collect_sorted_tuples(statistics.cart_rate_test(dataset.activity())) == [
        ("control", 8, 2, 0.25, None, None, None),
        ("variant_a", 8, 6, 0.75, 0.5, pytest.approx(2.0), True),
    ]
