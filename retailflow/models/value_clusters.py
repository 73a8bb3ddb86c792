"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

import datetime as dt
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import money
from retailflow.functions.clock import utc_date
from retailflow.functions.labels import is_paid
from retailflow.operators.dedupe import distinct_events
from retailflow.session import run_concurrently
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import store

NUM_CLUSTERS = 4
MEASURES = ("recency_days", "frequency", "monetary")

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 3


def customer_values(purchases: DataFrame, today: dt.date) -> DataFrame:
    """Compute each customer's recency in days, order count and total spend from paid purchases."""
    paid = distinct_events(purchases, ["user_id", "order_total"], is_paid())
    recency_days = F.datediff(F.lit(today), utc_date(F.max("event_ts")))
    return (
        paid.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.greatest(recency_days, F.lit(0)).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.greatest(money.total("order_total"), F.lit(0.0)).alias("monetary"),
        )
    )


def with_clusters(rfm: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a zero-based `cluster` using k-means on log-transformed, standardised RFM features.

    The log transform keeps a few high-spend outliers from forming their own cluster. Clusters are
    numbered by ascending spend, so labels are roughly comparable across runs.
    """
    rfm = materialize(rfm, "customer-values")
    log_cols = [F.log1p(name) for name in MEASURES]
    stats = rfm.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(std for _, std in stats):
        return rfm.withColumn("cluster", F.lit(0))
    scaled = F.array(
        *((col - mean) / (std or 1) for col, (mean, std) in zip(log_cols, stats))
    )
    features = rfm.withColumn("features", array_to_vector(scaled))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=40, tol=5e-3).fit(features)

    models = run_concurrently(
        rfm.sparkSession, *(partial(fit, seed) for seed in range(_NUM_INITIALISATIONS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    spend = [
        centre[MEASURES.index("monetary")] for centre in best_model.clusterCenters()
    ]
    ids_by_spend = sorted(range(len(spend)), key=spend.__getitem__)
    cluster = (F.array_position(F.lit(ids_by_spend), F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(features).select(*rfm.columns, cluster.alias("cluster"))


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's customer count and centre, converted back to the original units."""
    centre = [F.expm1(F.avg(F.log1p(name))).alias(name) for name in MEASURES]
    return clustered.groupBy("cluster").agg(F.count("*").alias("customers"), *centre)


def segment_customers(purchases: DataFrame, today: dt.date, folder: str) -> DataFrame:
    """Cluster all paying customers and write the cluster centres under `folder`."""
    clustered = with_clusters(customer_values(purchases, today))
    store(cluster_centres(clustered), f"{folder}/cluster_centres")
    return clustered
