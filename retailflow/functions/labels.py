"""Business rules for classifying individual events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName, as_column, first_match
from retailflow.functions.money import finite_or_null

# Referrer substrings for each traffic channel. The first match takes precedence.
CHANNEL_SITES = {
    "organic_search": ("google", "bing"),
    "social": ("facebook", "instagram", "youtube"),
}
EMAIL_REFERRER = "email_campaign"

# Exclusive upper bound on the order total for each order size.
ORDER_SIZE_LIMITS = {"small": 50, "medium": 200, "large": 500}
LARGEST_ORDER_SIZE = "whale"

# A high-value session must exceed both the duration and page view thresholds.
HIGH_VALUE_SECONDS = 300
HIGH_VALUE_PAGES = 5


def traffic_channel(referrer: ColumnOrName) -> Column:
    """Map a referrer to a traffic channel. Matching is case-sensitive, and only null is direct."""
    referrer = as_column(referrer)
    cases = [
        (referrer.contains(site), channel)
        for channel, sites in CHANNEL_SITES.items()
        for site in sites
    ]
    cases += [(referrer == EMAIL_REFERRER, "email"), (referrer.isNull(), "direct")]
    return first_match(cases, default="referral")


def order_size(order_total: ColumnOrName) -> Column:
    """Classify an order by its total. Null and non-finite totals default to the largest size."""
    amount = finite_or_null(order_total)
    cases = [(amount < limit, size) for size, limit in ORDER_SIZE_LIMITS.items()]
    return first_match(cases, default=LARGEST_ORDER_SIZE)


def is_high_value(
    seconds: ColumnOrName, pages: ColumnOrName, bounced: ColumnOrName
) -> Column:
    """Check whether a session exceeds both thresholds and did not bounce.

    Return null if an input is null and no other condition is false.
    """
    exceeds_duration = as_column(seconds) > HIGH_VALUE_SECONDS
    exceeds_page_views = as_column(pages) > HIGH_VALUE_PAGES
    return exceeds_duration & exceeds_page_views & ~as_column(bounced)


def discount_ratio(discount: ColumnOrName, subtotal: ColumnOrName) -> Column:
    """Return discount / subtotal, or 0 if the subtotal is not a finite positive number."""
    divisor = finite_or_null(subtotal)
    return F.when(
        divisor > 0, F.try_divide(finite_or_null(discount), divisor)
    ).otherwise(0.0)


def is_paid() -> Column:
    """Check whether a processed purchase or line item counts as revenue."""
    return F.col("payment_status") == "success"


def has_failed() -> Column:
    return F.col("payment_status") == "failed"


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)
