"""Statistical summaries: A/B test significance and order value distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.clock import utc_date
from retailflow.functions.labels import is_paid, is_type
from retailflow.operators.dedupe import distinct_events

CONTROL_VARIANT = "control"
# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def cart_rate_test(activity: DataFrame) -> DataFrame:
    """Compare each variant's add-to-cart rate to the control's with a two-proportion z-test.

    The unit of analysis is the user, since one user's events are not independent. Users exposed to
    more than one variant are excluded.
    """
    variant = F.col("ab_test_variant")
    users = F.col("users")
    converted = F.col("converted")
    variant_stats = (
        activity.dropna(subset=["user_id", "ab_test_variant"])
        .groupBy("user_id", variant)
        .agg(F.bool_or(is_type("add_to_cart")).alias("carted"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("variants_seen"),
            F.max(variant).alias("ab_test_variant"),
            F.bool_or("carted").alias("carted"),
        )
        .filter(F.col("variants_seen") == 1)
        .groupBy(variant)
        .agg(F.count("*").alias("users"), F.count_if("carted").alias("converted"))
        .withColumn("rate", converted / users)
    )
    is_control = variant == CONTROL_VARIANT
    control = F.col("control")
    control_row = (
        variant_stats.filter(is_control)
        .select(F.struct(users, converted, "rate"))
        .scalar()
    )
    rate_difference = F.col("rate") - control["rate"]
    pooled_rate = (converted + control["converted"]) / (users + control["users"])
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / users + 1 / control["users"])
    )
    z_score = F.try_divide(rate_difference, standard_error)
    return variant_stats.withColumn("control", F.when(~is_control, control_row)).select(
        *variant_stats.columns,
        rate_difference.alias("rate_difference"),
        z_score.alias("z_score"),
        (F.abs(z_score) > CRITICAL_Z).alias("significant"),
    )


def order_value_percentiles(purchases: DataFrame) -> DataFrame:
    """Compute min, max and approximate percentiles of paid order totals per month and currency."""
    is_valid_payment = is_paid() & money.finite_or_null("order_total").isNotNull()
    estimates = F.percentile_approx(
        "order_total", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        distinct_events(
            purchases, ["payment_currency", "order_total"], is_valid_payment
        )
        .groupBy(
            F.trunc(utc_date("event_ts"), "month").alias("month_start"),
            "payment_currency",
        )
        .agg(
            F.count("*").alias("purchase_count"),
            F.min("order_total").alias("min_total"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("order_total").alias("max_total"),
        )
    )
