"""Tests for the ML models, evaluated on held-out events."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow.models import (
    chargebacks,
    propensity,
    queries,
    recommendations,
    repeat_purchase,
    unusual_orders,
)
from retailflow.models.value_clusters import MEASURES
from retailflow.operators.dedupe import distinct_events
from retailflow.sources.dataset import Dataset
from retailflow.sql_specs import load_library_specs
from tests.support import shop
from tests.support.compare import (
    assert_matches_sql,
    collect_rows,
    query_rows,
    collect_sorted_tuples,
)
from tests.support.shop import activity, purchase

SPECS = load_library_specs()


def roc_auc(scored: pd.DataFrame, label: str) -> float:
    positives = scored.score[scored[label]]
    negatives = scored.score[~scored[label]]
    return (
        np.sign(np.subtract.outer(positives.values, negatives.values)).mean() + 1
    ) / 2


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "spec", "learned", "highest"),
    [
        (queries.purchase_propensity, "purchase_propensity_sessions", "score", 1),
        (
            queries.repeat_purchase_prediction,
            "repeat_purchase_prediction_buyers",
            "score",
            1,
        ),
        (
            queries.customer_value_clusters,
            "customer_value_clusters_measures",
            "cluster",
            3,
        ),
    ],
)
def test_predicts_every_row_on_edge_case_data(
    spark, request, data, query, spec, learned, highest
):
    data_dir = request.getfixturevalue(data)
    result = query(spark, data_dir)
    assert_matches_sql(result.drop(learned), data_dir, SPECS[spec])
    assert all(
        0 <= value <= highest for (value,) in collect_sorted_tuples(result, learned)
    )


def test_propensity_ranks_holdout_sessions_and_matches_after_reload(
    spark, shop_dir, tmp_path
):
    result = queries.purchase_propensity(spark, shop_dir, str(tmp_path))
    assert_matches_sql(
        result.drop("score"), shop_dir, SPECS["purchase_propensity_sessions"]
    )
    scored = pd.DataFrame(collect_rows(result))
    assert roc_auc(scored, "purchased") >= 0.68
    assert scored.score.mean() == pytest.approx(scored.purchased.mean(), abs=0.04)

    classifier = propensity.PROPENSITY
    data = Dataset(spark, shop_dir)
    metrics = classifier.quality(result).first()
    assert metrics.roc_auc == pytest.approx(roc_auc(scored, "purchased"), abs=1e-3)
    features = propensity.session_features(data.activity(), data.purchases())
    (tmp_path / classifier.name / "versions" / "9999-stopped-while-saving").mkdir()
    rescored = classifier.score(classifier.load(spark, str(tmp_path)), features)
    assert set(collect_sorted_tuples(rescored, "session_id", "score")) >= set(
        zip(scored.session_id, scored.score)
    )


def test_session_features_do_not_leak_future_events(dataset_of):
    earlier = [
        activity(-90, session_id="old"),
        purchase(-80, session_id="old"),
        activity(0),
    ]
    later = [
        activity(1, user_segment="vip"),
        purchase(0),
        activity(5, session_id="next"),
    ]

    def get_features(*events) -> tuple:
        data = dataset_of(*events)
        sessions = propensity.session_features(data.activity(), data.purchases())
        return collect_sorted_tuples(
            sessions.where("session_id = 's1'"), *propensity.PROPENSITY.features
        )[0]

    assert (
        get_features(*earlier, *later)
        == get_features(*earlier)
        != get_features(earlier[-1])
    )


def test_predicts_repeat_buyers_without_leakage_past_cutoff(spark, shop_dir, tmp_path):
    result = queries.repeat_purchase_prediction(spark, shop_dir)
    assert_matches_sql(
        result.drop("score"), shop_dir, SPECS["repeat_purchase_prediction_buyers"]
    )
    scored = pd.DataFrame(collect_rows(result))
    assert roc_auc(scored, "bought_again") >= 0.68

    # Shift holdout events forward a year to remove positive labels but keep deduplication order.
    is_holdout = F.col("date") >= queries.HORIZON_START
    event_ts = F.col("event_ts")
    shifted_ts = F.when(is_holdout, event_ts + dt.timedelta(days=365)).otherwise(
        event_ts
    )
    data = Dataset(spark, shop_dir)
    events = [
        df.withColumn("event_ts", shifted_ts)
        for df in (data.activity(), data.purchases())
    ]
    rescored = repeat_purchase.score_buyers(
        *events, queries.HORIZON_START, str(tmp_path)
    )
    assert rescored.where("bought_again").isEmpty()
    expected = dict(zip(scored.user_id, scored.score))
    assert dict(collect_sorted_tuples(rescored, "user_id", "score")) == pytest.approx(
        expected, abs=1e-9
    )


def test_value_clusters_are_compact_and_ordered_by_spend(spark, shop_dir, tmp_path):
    result = queries.customer_value_clusters(spark, shop_dir, str(tmp_path))
    assert_matches_sql(
        result.drop("cluster"), shop_dir, SPECS["customer_value_clusters_measures"]
    )
    customers = pd.DataFrame(collect_rows(result))
    log_features = np.log1p(customers[list(MEASURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.cluster).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.monetary.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers.cluster).mean() >= 0.98
    assert (
        distances[range(len(points)), customers.cluster].sum()
        <= 0.35 * (points.values**2).sum()
    )
    stored = spark.read.parquet(f"{tmp_path}/cluster_centres")
    assert dict(collect_sorted_tuples(stored, "cluster", "customers")) == Counter(
        customers.cluster
    )


def validate_and_count_hits(spark, data_dir: str) -> tuple[int, int]:
    """Validate recommendations and return hit counts for the model and a bestseller baseline."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for row in query_rows(data_dir, SPECS["first_interactions"]):
        split = train if row["first_date"] < queries.MONTH_START else holdout
        split[row["user_id"]].add(row["product_id"])
    for row in collect_rows(
        queries.product_recommendations(spark, data_dir).orderBy("place")
    ):
        recs_by_user[row["user_id"]].append(row)
    popularity = Counter(product for products in train.values() for product in products)
    bestsellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    assert recs_by_user.keys() <= train.keys()
    hits = bestseller_hits = 0
    for user in train:
        rows = recs_by_user[user]
        eligible = [product for product in bestsellers if product not in train[user]]
        products, scores = {row["product_id"] for row in rows}, [
            row["score"] for row in rows
        ]
        assert len(products) == min(10, len(eligible)) and products <= set(eligible)
        assert [row["place"] for row in rows] == list(range(1, len(products) + 1))
        assert scores == sorted(scores, reverse=True)
        hits += bool(products & holdout[user])
        bestseller_hits += bool(set(eligible[:10]) & holdout[user])
    return hits, bestseller_hits


def test_recommendations_outperform_bestseller_baseline(spark, large_dir):
    hits, bestseller_hits = validate_and_count_hits(spark, large_dir)
    assert hits >= 1.1 * bestseller_hits


def test_recommendations_handle_small_edge_case_and_empty_data(spark, datasets):
    for data_dir in datasets:
        hits, bestseller_hits = validate_and_count_hits(spark, data_dir)
        assert hits >= 0.8 * bestseller_hits


def test_hit_rate_counts_only_users_with_recommendations_and_new_interactions(spark):
    schema = "user_id string, product_id string, place int"
    recommended_rows = [("a", "P1", 1), ("a", "P2", 2), ("b", "P1", 1), ("c", "P1", 1)]
    recommended_df = shop.create_df(spark, recommended_rows, schema)
    holdout_rows = [("a", "P1"), ("a", "P2"), ("b", "P9"), ("stranger", "P1")]
    holdout_df = shop.create_df(
        spark, holdout_rows, "user_id string, product_id string"
    )
    assert collect_sorted_tuples(
        recommendations.hit_rate(recommended_df, holdout_df)
    ) == [(2, 0.5)]


def test_each_injected_anomaly_scores_highest_on_its_signal(dataset_of):
    def make_order(day: float, **fields) -> dict:
        defaults = {"session_id": f"s{day}", "order_total": 20.0 + day % 5}
        return purchase(day * 24 * 60, **defaults | fields)

    baseline = [
        make_order(day, user_id=user) for day in range(40) for user in ("ann", "bob")
    ]
    high_value = [
        make_order(day, user_id="rich", order_total=3000.0 + day) for day in range(40)
    ]
    failures = [
        make_order(53 - n / 200, status="failed", session_id="s53") for n in (1, 2, 3)
    ]
    anomalies = [
        make_order(50, event_id="amount", order_total=3000.0),
        make_order(51, event_id="place", geo=shop.GEO | {"country_code": "ZZ"}),
        make_order(
            52, event_id="device", device=shop.DEVICE | {"device_type": "tablet"}
        ),
        make_order(53, event_id="retry"),
    ]
    data = dataset_of(*baseline, *high_value, *failures, *anomalies)
    rows = collect_rows(
        unusual_orders.score_purchases(data.purchases(), data.activity())
    )
    for signal in ("amount", "place", "device", "retry"):
        top = max(rows, key=lambda row: row[f"{signal}_surprise"])
        assert (top["event_id"], top["main_signal"]) == (signal, signal)
    normal_ids = {event["event_id"] for event in baseline + high_value}
    assert max(row["score"] for row in rows if row["event_id"] in normal_ids) < 1
    flagged = {row["event_id"] for row in rows if row["is_flagged"]}
    assert flagged == {"amount", "place", "device", "retry"}


def test_flags_outliers_despite_multiple_order_events_or_null_currency(dataset_of):
    def make_order(day: int, user: str, **fields) -> dict:
        defaults = {
            "session_id": f"s{day}",
            "order_total": 20.0 + day % 5,
            "user_id": user,
        }
        return purchase(day * 24 * 60, **defaults | fields)

    foreign_geo = shop.GEO | {"country_code": "ZZ"}
    no_currency = shop.PAYMENT | {"currency": None}
    data = dataset_of(
        *(make_order(day, user) for day in range(20) for user in ("ann", "bob", "cy")),
        make_order(30, "ann", order_id="settled", order_total=3000.0, status="pending"),
        make_order(31, "ann", order_id="settled", order_total=3000.0),
        make_order(
            30, "bob", order_id="no currency", order_total=3e6, payment=no_currency
        ),
        make_order(30, "cy", order_id="abroad", geo=foreign_geo, status="pending"),
        make_order(31, "cy", order_id="abroad", geo=foreign_geo),
    )
    scores = unusual_orders.score_purchases(data.purchases(), data.activity())
    flagged = Counter(
        order_id
        for (order_id,) in collect_sorted_tuples(scores.where("is_flagged"), "order_id")
    )
    assert flagged == {"settled": 2, "no currency": 1, "abroad": 2}


def test_flagged_orders_have_higher_dispute_rate(spark, large_dir):
    bands = {
        row["min_score"]: row
        for row in collect_rows(queries.fraud_review_yield(spark, large_dir))
    }
    overall = bands[0]
    flagged = bands[unusual_orders.ANOMALY_THRESHOLD]
    assert overall["recall"] == 1 and flagged["orders"] < 0.05 * overall["orders"]
    assert flagged["precision"] > 3 * overall["precision"]


def test_predicts_fraud_chargebacks_for_holdout_orders(spark, large_dir):
    scored = pd.DataFrame(collect_rows(queries.chargeback_prediction(spark, large_dir)))
    assert scored.order_id.is_unique
    assert roc_auc(scored, "is_fraud") >= 0.65
    assert scored.score.mean() == pytest.approx(scored.is_fraud.mean(), abs=0.01)


def test_fraud_training_labels_use_only_disputes_before_cutoff(spark, tmp_path):
    day, cutoff = 24 * 60, shop.NOON.date()
    ages = {"old": 90, "disputed": 30, "disputed later": 15, "new": 0}
    events = [
        purchase(-age * day, order_id=name)
        for name, age in ages.items()
        for _ in range(2)
    ]
    events += [
        purchase(-day, "failed", order_id="unpaid"),
        purchase(-day, order_id=None),
    ]
    cases = [
        ("disputed", -1, "FRAUD"),
        ("disputed", -2, "fraud"),
        ("old", -50, "not_received"),
    ]
    cases += [("disputed later", 0, "fraud"), ("new", 9, "fraud"), (None, -1, "fraud")]
    disputes = [
        {
            "chargeback_id": n,
            "order_id": name,
            "opened_at": shop.at(days * day),
            "reason": reason,
        }
        for n, (name, days, reason) in enumerate(cases)
    ]
    data_dir = shop.write_dataset(
        tmp_path, purchases=shop.landed(events), chargebacks=disputes
    )
    data = Dataset(spark, data_dir)
    inputs = data.purchases(), data.activity(), data.chargebacks()
    examples = chargebacks.training_orders(*inputs, cutoff)
    examples = examples.withColumn("exposure", F.round(F.exp("log_exposure"), 2))
    assert set(collect_sorted_tuples(examples, "order_id", "is_fraud", "exposure")) == {
        ("old", False, 1.0),
        ("disputed", True, 0.5),
        ("disputed later", False, 0.25),
    }
    scored = queries.chargeback_prediction(spark, data_dir, cutoff=cutoff)
    assert collect_sorted_tuples(scored, "order_id", "is_fraud") == [("new", True)]


def test_chargeback_prediction_handles_edge_case_and_empty_data(
    spark, awkward_dir, empty_dir
):
    scores = collect_sorted_tuples(
        queries.chargeback_prediction(spark, awkward_dir), "score"
    )
    assert scores and all(0 <= score <= 1 for (score,) in scores)
    assert queries.chargeback_prediction(spark, empty_dir).isEmpty()


def test_recommender_handles_fewer_users_than_preference_groups(spark):
    schema = "user_id string, product_id string, times long"
    assert recommendations.recommend_products(
        shop.create_df(spark, [("a", "P1", 1)], schema), 100
    ).isEmpty()


def test_every_purchase_event_gets_a_finite_score(spark, datasets):
    for data_dir in datasets:
        scores = dict(
            collect_sorted_tuples(
                queries.unusual_order_scores(spark, data_dir), "event_id", "score"
            )
        )
        events = distinct_events(Dataset(spark, data_dir).purchases(), [])
        assert sorted(zip(scores)) == collect_sorted_tuples(events, "event_id")
        assert all(0 <= score < float("inf") for score in scores.values())
