"""Registry of the jobs a deployment can run, mapping each name to a function and its inputs.

Each input is a warehouse table or an event source defined by `Deployment`.
"""

from retailflow.behavior import audience, products, sessions, statistics
from retailflow.models import (
    propensity,
    recommendations,
    repeat_purchase,
    unusual_orders,
    value_clusters,
)
from retailflow.quality import audits, constraints, orders
from retailflow.reports import finance, sales, traffic
from retailflow.streaming import (
    checkouts,
    counters,
    screening,
    trending,
    users,
    visits,
    windows,
)
from retailflow.warehouse import dimensions, rollup

_EVENTS = ["activity", "purchases"]

# Called with the inputs and today's date.
REPORTS = {
    "daily_revenue_trend": (sales.revenue_trend, ["lake"]),
    "top_products": (sales.top_products, ["lake"]),
    "city_revenue": (sales.top_cities, ["lake"]),
    "payment_method_breakdown": (sales.payment_methods, ["lake"]),
    "coupon_effectiveness": (sales.coupons, ["lake"]),
    "order_size_mix": (sales.order_sizes, ["lake"]),
    "customer_segment_summary": (sales.segments, ["lake", "dim_user"]),
    "device_channel_revenue": (sales.device_channels, ["lake"]),
    "device_channel_revenue_once": (sales.device_channels_once, ["lake"]),
    "conversion_funnel": (traffic.funnel, ["lake"]),
    "hourly_traffic": (traffic.hourly, ["lake"]),
    "ab_test_results": (traffic.variants, ["lake"]),
    "channel_engagement": (traffic.channels, ["lake"]),
    "daily_revenue_growth": (finance.revenue_growth, ["daily_sales"]),
    "month_to_date_revenue": (finance.month_to_date, ["daily_sales"]),
    "category_contribution": (finance.category_shares, ["category_performance"]),
    "top_customers": (finance.top_customers, ["fact_orders", "dim_user"]),
}

# Called with the running streams, the inputs and the lake.
LIVE_TABLES = {
    "closed_sales": (windows.append_closed_sales, ["live_purchases"]),
    "estimated_funnel": (windows.track_estimated_funnel, ["live_activity"]),
    "payment_failures": (windows.track_payment_failures, ["live_purchases"]),
    "trending_products": (trending.track_trending, ["live_activity", "dim_product"]),
    "checkouts": (checkouts.track_checkouts, ["live_activity", "live_purchases"]),
    "visits": (visits.track_visits, ["live_activity"]),
    "users": (users.track_users, ["live_activity", "dim_user"]),
    "new_purchases": (screening.pass_new_purchases, ["decoded_purchases"]),
    "new_activity": (screening.pass_new_activity, ["decoded_activity"]),
    "quarantine": (screening.split_unusable, ["topics"]),
    "send_counts": (counters.track_sends, ["topics"]),
}
# Merge-on-read live tables, stored as base files plus change files. Called with the lake.
MERGED_ON_READ = {
    "checkouts": checkouts.checkout_table,
    "visits": visits.Visits,
    "users": users.user_table,
}

# Called with only the inputs, since these jobs cover the full history.
ANALYSES = {
    "session_summary": (sessions.session_summaries, _EVENTS),
    "ordered_session_funnel": (sessions.ordered_funnel, _EVENTS),
    "search_term_conversion": (sessions.search_conversion, _EVENTS),
    "channel_attribution": (sessions.last_touch_attribution, _EVENTS),
    "abandoned_carts": (products.abandoned_products, [*_EVENTS, "dim_product"]),
    "product_conversion": (
        products.conversion_by_product,
        ["activity", "lines", "dim_product"],
    ),
    "products_bought_together": (products.product_affinities, ["lines"]),
    "product_navigation_rank": (products.navigation_rank, ["activity"]),
    "rolling_active_users": (audience.active_users, ["activity"]),
    "cohort_retention": (audience.weekly_retention, ["purchases"]),
    "identity_stitching": (audience.identities, _EVENTS),
    "ab_test_significance": (statistics.cart_rate_test, ["activity"]),
    "approx_order_value_percentiles": (
        statistics.order_value_percentiles,
        ["purchases"],
    ),
    "unusual_order_scores": (unusual_orders.score_purchases, ["purchases", "activity"]),
    "user_segment_history": (dimensions.segment_history, ["activity"]),
    "star_revenue_rollup": (rollup.revenue_rollup, ["purchases", "dim_product"]),
    "sales_window_history": (windows.SALES.compute, ["purchases"]),
    "funnel_window_history": (windows.FUNNEL.compute, ["activity"]),
}
AUDITS = {
    "event_id_quality_report": (audits.event_ids, ["lake"]),
    "warehouse_key_audit": (audits.fact_keys, ["landed"]),
    "warehouse_constraint_audit": (constraints.violations, ["lake", "daily_sales"]),
    "dimension_orphan_audit": (audits.unknown_ids, ["lake", "dim_product", "dim_user"]),
    "offset_gap_audit": (audits.lost_offsets, ["landed"]),
    "arrival_delay_profile": (audits.send_delays, ["landed"]),
    "payload_field_drift": (audits.payload_fields, ["topics"]),
    "order_arithmetic_audit": (orders.arithmetic_errors, ["purchases"]),
    "revenue_reconciliation": (orders.revenue_by_layer, ["purchases"]),
}

# Called with the inputs, the model's as-of date and its output directory.
MODELS = {
    "purchase_propensity": (propensity.score_sessions, _EVENTS),
    "repeat_purchase_prediction": (repeat_purchase.score_buyers, _EVENTS),
    "product_recommendations": (recommendations.recommend, _EVENTS),
    "customer_value_clusters": (value_clusters.segment_customers, ["purchases"]),
}
