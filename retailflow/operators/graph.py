"""Connected components and PageRank implemented as iterative joins.

Each pass is checkpointed to shared storage, which truncates lineage and limits recomputation after
executor loss to one pass. Checkpoints are released once later passes no longer need them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import ROWS_PER_SALT, salted_join
from retailflow.sources.scratch import IterationCheckpoint, materialize, materialized

_STEPS_PER_PASS = 6


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` that has an edge (`a`, `b`) to another node.

    Each pass merges every node into a nearby one and keeps only the edges between different
    merged nodes, until none remain (local contraction; Lacki, Mirrokni and Wlodarczyk, 2018).
    The graph shrinks by a constant factor each time, so even a long chain takes few passes.
    """
    passes = []
    checkpoint = IterationCheckpoint("links")
    links = checkpoint.advance(_distinct_undirected_edges(links))
    while link_count := links.count():
        # A small graph cannot have a hot key, so skip the key counts that salting requires.
        salted = link_count > ROWS_PER_SALT
        pass_labels = _min_neighbor_labels(links, len(passes), salted)
        for endpoint in ("a", "b"):
            links = _relabel(links, endpoint, pass_labels, salted)
        links = checkpoint.advance(_distinct_undirected_edges(links))
        passes.append((pass_labels, salted))
    labels = links.toDF("node", "component")
    for pass_labels, salted in reversed(passes):
        labels = _relabel(pass_labels, "component", labels, salted)
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute a weighted PageRank `score` per `node` from distinct (source, target, weight) edges.

    Scores sum to 1. Dangling nodes teleport uniformly to all nodes. Iterates
    `score = teleport + damping * inflow` until no score changes by more than
    `tolerance * teleport`, which keeps every score's relative error within about twice the
    tolerance, even for small scores.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalised = salted_join(edges, out_weights, "source", ["target"]).select(
        "source", "target", (F.col("weight") / F.col("total")).alias("share")
    )
    # A zero-weight self-loop keeps each node in the result and exposes its previous score.
    transitions = materialize(
        normalised.union(nodes.select("node", "node", F.lit(0.0))), "moves"
    )
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    teleport = 1 - damping
    checkpoint = IterationCheckpoint("scores")
    delta = F.col("score") - F.col("previous")
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = _page_rank_iteration(scores, transitions, damping, teleport)
        scores = checkpoint.advance(scores)
        total, mean_delta, max_delta = scores.agg(
            F.sum("score"), F.avg(delta), F.max(F.abs(delta))
        ).first()
        if total is None or max_delta <= tolerance * teleport:
            return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
        # The teleport term does not affect normalised scores. A stable total converges fastest.
        teleport -= mean_delta


def _page_rank_iteration(
    scores: DataFrame, transitions: DataFrame, damping: float, teleport: float
) -> DataFrame:
    contributions = transitions.join(
        scores.select(F.col("node").alias("source"), "score"), "source"
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        (teleport + damping * F.sum(F.col("share") * F.col("score"))).alias("score"),
        F.max(F.when(F.col("source") == F.col("target"), F.col("score"))).alias(
            "previous"
        ),
    )


def _distinct_undirected_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


@materialized("merged-nodes")
def _min_neighbor_labels(links: DataFrame, seed: int, salted: bool) -> DataFrame:
    """Follow each node's lowest-hash neighbour for two hops and use the lower-hash hop as label."""

    def build_sort_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("rank"), F.col(node).alias("node")
        )

    min_neighbors = (
        links.union(links.select("b", "a"))
        .groupBy(F.col("a").alias("node"))
        .agg(F.min(build_sort_key("b"))["node"].alias("component"))
    )
    # AQE can split a join skewed by a high-degree node only if neither side is a direct aggregate.
    min_neighbors = materialize(min_neighbors, "first-neighbours")
    two_hops = _relabel(
        min_neighbors.withColumn("beyond", F.col("component")),
        "beyond",
        min_neighbors,
        salted,
    )
    label = F.least(build_sort_key("component"), build_sort_key("beyond"))["node"]
    return two_hops.select("node", label.alias("component"))


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, salted: bool
) -> DataFrame:
    """Replace the node IDs in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    if salted:
        joined = salted_join(rows, lookup, column, rows.columns, "left")
    else:
        joined = rows.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(rows.columns)
