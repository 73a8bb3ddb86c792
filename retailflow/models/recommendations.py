"""Recommend to each user the unseen products that are most popular among similar users.

Users are clustered by the products they interact with, and the whole catalog is ranked per cluster.
This scales linearly with the interactions: unlike neighbourhood or latent factor models it needs
no product pairs or user-by-product scores, and a popular product does not become a hot key.
"""

import datetime as dt
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.behavior.products import purchased_products
from retailflow.functions.clock import utc_date
from retailflow.functions.labels import is_type
from retailflow.operators.dedupe import distinct_events
from retailflow.operators.joins import union_all
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import store

log = logging.getLogger(__name__)

INTEREST_TYPES = ("product_view", "add_to_cart", "wishlist_add")
NUM_RECOMMENDATIONS = 10
# More clusters capture finer preferences, but each one requires ranking the whole catalog.
NUM_USER_CLUSTERS = 64

_HASHED_PRODUCTS = 2**13
# Each cluster is smoothed with this many pseudo-interactions, distributed by global popularity,
# so clusters with little data fall back to popular products.
_PRIOR_INTERACTIONS = 500

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def interactions(
    activity: DataFrame, purchases: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return every observed user-product pair, with its pre-cutoff interaction count as `times`."""
    browse_events = distinct_events(
        activity, _USER_PRODUCT_KEY, is_type(*INTEREST_TYPES)
    )
    return (
        union_all([browse_events, purchased_products(purchases)])
        .dropna(subset=_USER_PRODUCT_KEY)
        .groupBy(_USER_PRODUCT_KEY)
        .agg(F.count_if(utc_date("event_ts") < cutoff).alias("times"))
    )


def recommend_products(
    history: DataFrame,
    groups: int = NUM_USER_CLUSTERS,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top `count` unseen products per user in `history` (user_id, product_id, times)."""
    clustered_history = history.join(
        materialize(_cluster_users(history, groups), "taste-groups"), "user_id"
    )
    ranking = materialize(_rank_products(clustered_history), "group-rankings")
    # The top unseen ranks lie within the first `count` + (number seen) ranks. Each rank appears at
    # most once per user, so the collected list is bounded by the catalog size.
    seen_ranks = F.collect_list("rank")
    unseen_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), F.size(seen_ranks) + count), seen_ranks),
        1,
        count,
    )
    return (
        clustered_history.join(ranking, ["group", "product_id"])
        .groupBy("user_id", "group")
        .agg(unseen_ranks.alias("free"))
        .select("user_id", "group", F.posexplode("free").alias("index", "rank"))
        .join(ranking, ["group", "rank"])
        .select("user_id", (F.col("index") + 1).alias("place"), "product_id", "score")
    )


def hit_rate(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row with the test user count and the fraction with at least one hit.

    Test users have both recommendations and interactions with new products in `holdout`.
    """
    test_interactions = holdout.join(
        recommendations.filter(F.col("place") == 1), "user_id", "semi"
    )
    return (
        test_interactions.join(recommendations, _USER_PRODUCT_KEY, "left")
        .groupBy("user_id")
        .agg((F.count("place") > 0).alias("hit"))
        .agg(
            F.count("*").alias("test_users"),
            F.avg(F.col("hit").cast("int")).alias("hit_rate"),
        )
    )


def recommend(
    activity: DataFrame,
    purchases: DataFrame,
    cutoff: dt.date,
    folder: str,
    groups: int = NUM_USER_CLUSTERS,
) -> DataFrame:
    """Write recommendations trained on data before the cutoff, and log their holdout hit rate."""
    interaction_counts = materialize(
        interactions(activity, purchases, cutoff), "interactions"
    )
    seen_before_cutoff = F.col("times") > 0
    recommendations = store(
        recommend_products(interaction_counts.filter(seen_before_cutoff), groups),
        f"{folder}/product_suggestions",
    )
    log.info(
        "Suggestions: %s",
        hit_rate(recommendations, interaction_counts.filter(~seen_before_cutoff))
        .first()
        .asDict(),
    )
    return recommendations


def _cluster_users(history: DataFrame, groups: int) -> DataFrame:
    """Assign each user a `group` using spherical k-means on TF-IDF vectors of their products."""
    product_tokens = F.array_repeat(
        "product_id", F.round(F.log2(F.col("times") + 1)).cast("int")
    )
    user_products = history.groupBy("user_id").agg(
        F.flatten(F.collect_list(product_tokens)).alias("products")
    )
    hashing_tf = HashingTF(
        inputCol="products", outputCol="counts", numFeatures=_HASHED_PRODUCTS
    )
    tf_vectors = materialize(
        hashing_tf.transform(user_products).drop("products"), "user-vectors"
    )
    if tf_vectors.isEmpty():
        return tf_vectors.select("user_id", F.lit(0).alias("group"))
    # Clip the IDF: a product shared by all users would get zero weight, leaving some users with
    # a zero vector, for which cosine distance is undefined.
    idf_weights = IDF(inputCol="counts").fit(tf_vectors).idf.toArray().clip(min=0.1)
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf_weights), inputCol="counts", outputCol="features"
    )
    tfidf_vectors = idf_scaler.transform(tf_vectors)
    k_means = KMeans(
        k=groups, distanceMeasure="cosine", initMode="random", maxIter=8, seed=1
    )
    clustered_users = k_means.fit(tfidf_vectors).transform(tfidf_vectors)
    return clustered_users.select("user_id", F.col("prediction").alias("group"))


def _rank_products(clustered_history: DataFrame) -> DataFrame:
    """Rank all products in each cluster by `score`, their smoothed share of its interactions."""
    user_counts = materialize(
        clustered_history.groupBy("group", "product_id").count(), "group-fans"
    )
    total, max_cluster_id = user_counts.agg(F.sum("count"), F.max("group")).first()
    priors = (
        user_counts.groupBy("product_id")
        .agg((F.sum("count") / F.lit(total) * _PRIOR_INTERACTIONS).alias("count"))
        .withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(max_cluster_id or 0)))
        )
    )
    # Each window partition holds only one row per product.
    cluster_window = Window.partitionBy("group")
    weight = F.col("weight")
    return (
        user_counts.unionByName(priors)
        .groupBy("group", "product_id")
        .agg(F.sum("count").alias("weight"))
        .select(
            "group",
            "product_id",
            F.row_number()
            .over(cluster_window.orderBy(weight.desc(), "product_id"))
            .alias("rank"),
            (weight / F.sum(weight).over(cluster_window)).alias("score"),
        )
    )
