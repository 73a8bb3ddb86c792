"""Score purchases by how far they deviate from the buyer's profile, to prioritize fraud review.

Each signal's anomaly score is roughly a negative log probability, so the scores are additive. A
buyer's profile is built from their other orders and sessions. All events of the order being scored
are excluded, so an order sent as pending and again as paid cannot lower its own score.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.clock import HOUR, shift_timestamp, time_bucket
from retailflow.functions.labels import has_failed, is_paid
from retailflow.operators.dedupe import distinct_events
from retailflow.operators.joins import salted_join, union_all
from retailflow.operators.timeline import Timeline, running_sum
from retailflow.sources.scratch import materialize

# Corresponds to a probability of about 1 in 400.
ANOMALY_THRESHOLD = 6.0
RETRY_WINDOW = HOUR

# Each failed payment shortly before a purchase is treated as having a probability of 1 in 10.
_SCORE_PER_FAILURE = math.log(10)
# Each buyer's amount statistics are smoothed with this many purchases by an average buyer.
_PRIOR_PURCHASES = 3
# Currencies with fewer purchases fall back to the statistics across all currencies.
_MIN_CURRENCY_PURCHASES = 20
# Prior for how often buyers switch country or device, as changes and opportunities to change.
_PRIOR_CHANGES, _PRIOR_CHANCES = 0.1, 2.0

_CATEGORICAL_FEATURES = {"place": "country_code", "device": "device_type"}
_SIGNALS = ("amount", *_CATEGORICAL_FEATURES, "retry")
ANOMALY_SCORE_COLUMNS = tuple(f"{signal}_surprise" for signal in _SIGNALS)
# Profiles have one row per buyer, country and device type.
_PROFILE_KEY = ("user_id", *_CATEGORICAL_FEATURES.values())


def score_purchases(purchases: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each purchase event with four anomaly scores, their sum `score` and `main_signal`."""
    id_cols = ["order_id", "user_id", "session_id"]
    purchase_cols = [*id_cols, "order_total", "payment_currency", "payment_status"]
    events = distinct_events(
        purchases, [*purchase_cols, *_CATEGORICAL_FEATURES.values()]
    )
    events = materialize(events, "purchase-events")
    standardised_events = materialize(
        _with_order_contribution(_with_standardised_amount(events)), "sized-purchases"
    )
    profiles = materialize(
        _build_buyer_profiles(standardised_events, activity), "buyer-habits"
    )
    keyed_events = standardised_events.withColumn("haunt", F.struct(*_PROFILE_KEY))
    enriched_events = salted_join(
        keyed_events, profiles, "haunt", ["event_id"], "left"
    ).join(_count_recent_failures(events), "event_id", "left")
    anomaly_scores = {
        "amount_surprise": _amount_anomaly_score(),
        **{
            f"{feature}_surprise": _categorical_anomaly_score(feature, profiles)
            for feature in _CATEGORICAL_FEATURES
        },
        "retry_surprise": F.col("failures") * _SCORE_PER_FAILURE,
    }
    score = sum(F.col(name) for name in anomaly_scores)
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("surprise"), F.lit(signal).alias("signal"))
            for name, signal in zip(anomaly_scores, _SIGNALS)
        )
    )
    return (
        enriched_events.withColumns(anomaly_scores)
        .fillna(0.0, list(anomaly_scores))
        .select(
            "event_id",
            *purchase_cols,
            "event_ts",
            *anomaly_scores,
            score.alias("score"),
            F.when(score > 0, top_signal["signal"]).alias("main_signal"),
            (score >= ANOMALY_THRESHOLD).alias("is_flagged"),
        )
    )


def fraud_disputes(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.filter(F.lower("reason") == "fraud").select("order_id", "reason")


def review_yield(scored_events: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Compute precision and recall of reviewing paid orders at or above each integer `min_score`.

    `precision` is the fraction of those orders disputed as fraud, and `recall` is the fraction of
    all fraud-disputed orders they include. Scores are capped at twice `ANOMALY_THRESHOLD`.
    """
    disputes = fraud_disputes(chargebacks)
    orders = (
        union_all(
            [scored_events.filter(is_paid()).select("order_id", "score"), disputes]
        )
        .groupBy("order_id")
        .agg(F.max("score").alias("score"), (F.count("reason") > 0).alias("is_fraud"))
        .dropna()
    )
    score_bin = (
        F.floor(F.least("score", F.lit(2 * ANOMALY_THRESHOLD)))
        .cast("int")
        .alias("min_score")
    )
    bins = orders.groupBy(score_bin).agg(
        F.count("*").alias("all"), F.count_if("is_fraud").alias("bad")
    )
    # Unpartitioned windows are safe here: there is only one row per integer score.
    cumulative_window = Window.orderBy(F.desc("min_score"))
    reviewed_count = F.sum("all").over(cumulative_window)
    fraud_count = F.sum("bad").over(cumulative_window)
    return bins.select(
        "min_score",
        reviewed_count.alias("orders"),
        fraud_count.alias("fraud_orders"),
        (fraud_count / reviewed_count).alias("precision"),
        F.try_divide(fraud_count, F.sum("bad").over(Window.partitionBy())).alias(
            "recall"
        ),
    ).orderBy("min_score")


def _with_standardised_amount(events: DataFrame) -> DataFrame:
    """Add `size`, the z-score of the log order total within its currency."""
    amount = money.finite_or_null("order_total")
    log_amount = F.signum(amount) * F.log1p(F.abs(amount))
    agg_exprs = F.avg(log_amount).alias("typical"), F.stddev_pop(log_amount).alias(
        "spread"
    )
    currency_stats = events.groupBy("payment_currency").agg(
        *agg_exprs, F.count(amount).alias("amounts")
    )
    currency_stats = currency_stats.filter(
        (F.col("amounts") >= _MIN_CURRENCY_PURCHASES) & (F.col("spread") > 0)
    )
    global_stats = events.agg(*agg_exprs).first().asDict()
    mean, stddev = (
        F.coalesce(name, F.lit(value)) for name, value in global_stats.items()
    )
    with_stats = events.join(
        materialize(currency_stats, "currency-norms"), "payment_currency", "left"
    )
    return with_stats.withColumn("size", F.try_divide(log_amount - mean, stddev))


def _with_order_contribution(events: DataFrame) -> DataFrame:
    """Add to each event its order's contribution to the profile: one amount and one session."""
    keyed_events = events.withColumn(
        "order", F.struct("user_id", F.coalesce("order_id", "event_id"))
    )
    orders = keyed_events.groupBy("order").agg(
        F.avg("size").alias("order_size"),
        F.min("session_id").alias("order_session"),
        F.min("event_id").alias("order_event"),
        F.count("*").alias("order_events"),
    )
    return salted_join(
        keyed_events, orders, "order", ["event_id"], counted_in="order_events"
    )


def _build_buyer_profiles(events: DataFrame, activity: DataFrame) -> DataFrame:
    """Build one row per profile key (`haunt`).

    Each row holds the buyer's overall amount statistics and session count, plus their session
    counts for that row's country and device type.
    """
    amount_zscore = F.col("size")
    agg_exprs = {
        "sizes": F.count(amount_zscore),
        "sum": F.sum(amount_zscore),
        "squares": F.sum(amount_zscore * amount_zscore),
        "sessions": F.count_distinct("session_id"),
    }
    order_contributions = events.select(
        *_PROFILE_KEY,
        F.col("order_session").alias("session_id"),
        F.when(F.col("event_id") == F.col("order_event"), F.col("order_size")).alias(
            "size"
        ),
    )
    profile_stats = (
        union_all([order_contributions, activity.select(*_PROFILE_KEY, "session_id")])
        .dropna(subset="user_id")
        .groupBy(*_PROFILE_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )

    def sum_per_user(name: str, *partition_cols: str) -> Column:
        return F.sum(name).over(Window.partitionBy("user_id", *partition_cols))

    return profile_stats.select(
        F.struct(*_PROFILE_KEY).alias("haunt"),
        *(sum_per_user(name).alias(name) for name in agg_exprs),
        *(
            sum_per_user("sessions", column).alias(f"{feature}_sessions")
            for feature, column in _CATEGORICAL_FEATURES.items()
        ),
    )


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score of the amount relative to the buyer's other orders."""
    order_amount = F.col("order_size")
    smoothed_count = F.col("sizes") - 1 + _PRIOR_PURCHASES
    mean = (F.col("sum") - order_amount) / smoothed_count
    variance = (
        F.col("squares") - order_amount * order_amount + _PRIOR_PURCHASES
    ) / smoothed_count - mean * mean
    fallback_score = F.pow("size", 2) / 2
    return F.coalesce(
        F.try_divide(F.pow(F.col("size") - mean, 2), 2 * variance), fallback_score
    )


def _categorical_anomaly_score(feature: str, profiles: DataFrame) -> Column:
    """Score how rare the feature value is in the buyer's other sessions, or 0 if all share it.

    A value not seen before for the buyer gets a fractional session count. This is the concentration
    parameter of a Chinese restaurant process, estimated from the change rate across all buyers.
    """
    changes, opportunities = _global_change_counts(feature, profiles)
    concentration = (max(changes - 1, 0) + _PRIOR_CHANGES) / (
        opportunities + _PRIOR_CHANCES
    )
    own_sessions = F.isnotnull("order_session").cast("int")
    other_sessions = F.col("sessions") - own_sessions
    matching_sessions = F.col(f"{feature}_sessions") - own_sessions
    inverse_probability = F.when(
        matching_sessions > 0, other_sessions / matching_sessions
    ).otherwise(1 + other_sessions / concentration)
    return F.when(
        F.isnotnull(_CATEGORICAL_FEATURES[feature]), F.log(inverse_probability)
    )


def _global_change_counts(feature: str, profiles: DataFrame) -> tuple[int, float]:
    """Sum buyers' changes (distinct values minus one) and opportunities (log session count)."""
    value = F.col(f"haunt.{_CATEGORICAL_FEATURES[feature]}")
    buyer_changes = (
        profiles.filter(
            (F.col("sizes") > 0) & (F.col("sessions") > 1) & value.isNotNull()
        )
        .groupBy("haunt.user_id", "sessions")
        .agg((F.count_distinct(value) - 1).alias("changes"))
    )
    changes, opportunities = buyer_changes.agg(
        F.sum("changes"), F.sum(F.log("sessions"))
    ).first()
    return changes or 0, opportunities or 0.0


def _count_recent_failures(events: DataFrame) -> DataFrame:
    """Count the buyer's failed payments in the retry window before each `event_id`."""
    attempts = events.dropna(subset="user_id")
    failed_attempts = attempts.filter(has_failed()).select("user_id", "event_ts")
    deltas = [
        attempts.select("user_id", "event_ts", "event_id", F.lit(0).alias("change")),
        failed_attempts.withColumn("change", F.lit(1)),
        failed_attempts.withColumns(
            {"event_ts": shift_timestamp("event_ts", RETRY_WINDOW), "change": F.lit(-1)}
        ),
    ]
    timeline = Timeline(
        ["user_id"], ["event_ts", "change"], time_bucket("event_ts", HOUR)
    )
    failure_counts = timeline.annotate(
        union_all(deltas), failures=running_sum("change")
    )
    return (
        failure_counts.dropna(subset="event_id")
        .filter("failures > 0")
        .select("event_id", "failures")
    )
