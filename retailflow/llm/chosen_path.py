"""Find candidates for similar sets with chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each node samples 1 / threshold sketch positions on average and, for each position, routes every
member to a child by its MinHash token. Two sets at the similarity threshold therefore share one
node per level on average, while unrelated sets diverge quickly. Small nodes are compared pairwise.

Near-duplicates never diverge, so the members of a larger node are first compared with a pivot
member. A dense cluster around the pivot is removed from the tree and emitted as one group, along
with every member that could be similar to one in the cluster.

Nodes too large for one task are expanded as DataFrames. Other subtrees are built within a task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import (
    flatten_bytes,
    positions_in_runs,
    find_runs,
    rebatch_by_key,
)
from retailflow.llm.frames import broadcast_if_small
from retailflow.llm.shingles import SKETCH_TOKENS, mix64
from retailflow.operators.joins import union_all
from retailflow.sources.scratch import materialize

# A node has a dense cluster if this fraction of members is within this Hamming radius of its pivot.
_DENSE_CLUSTER_FRACTION = 0.25
_DENSE_CLUSTER_RADIUS = SKETCH_TOKENS // 4


@dataclass(frozen=True)
class Forest:
    """Configures enough independent trees to find a pair at the threshold with the given `recall`.

    The guarantee holds for pairs that reach a leaf within `depth` levels. Each level splits
    unrelated sets up to 256 ways, so most pairs reach a leaf within a few levels and are missed far
    less often.
    """

    similarity_percent: int = 80
    recall: float = 0.999
    depth: int = 8
    leaf_size: int = 32
    task_node_size: int = 10_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(f"Not a usable threshold and recall: {self}")

    @property
    def trees(self) -> int:
        threshold = self.similarity_percent / 100
        min_samples, extra_sample_prob = divmod(1 / threshold, 1)
        miss_prob = 0.0
        for _ in range(self.depth):
            child_miss_prob = 1 - threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**min_samples * (
                1 - extra_sample_prob * (1 - child_miss_prob)
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def radius(self) -> int:
        """Maximum Hamming distance for candidates: five standard deviations past the threshold."""
        mean_distance = SKETCH_TOKENS * (1 - self.similarity_percent / 100)
        return math.floor(
            mean_distance + 5 * math.sqrt(mean_distance * self.similarity_percent / 100)
        )


def candidate_groups(sets: DataFrame, forest: Forest) -> DataFrame:
    """Return (`group`, `id`) rows in which similar sets (`id`, `sketch`) share a group.

    The output size scales with the number of sets, not with the number of similar pairs.
    """
    roots = F.array(
        *(F.xxhash64(F.lit(forest.seed), F.lit(n)) for n in range(forest.trees))
    )
    members = sets.select(F.explode(roots).alias("path"), "id", "sketch")
    pivots = sets.select(F.col("id").alias("group"), F.col("sketch").alias("pivot"))
    small_node_dfs, group_dfs = [], []
    while True:
        members = _expand_nodes(members, forest)
        nodes = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("id").alias("group")
        )
        large_nodes = materialize(
            nodes.filter(F.col("size") > forest.task_node_size), "large-nodes"
        )
        if not (count := large_nodes.count()):
            break
        maybe_broadcast = partial(
            broadcast_if_small, count=count, row_bytes=2 * SKETCH_TOKENS
        )
        large_nodes = maybe_broadcast(
            materialize(maybe_broadcast(large_nodes).join(pivots, "group"), "pivots")
        )
        small_node_dfs.append(members.join(large_nodes, "path", "anti"))
        distances = _with_cluster_distance(members.join(large_nodes, "path"), count)
        group_dfs.append(
            distances.filter(F.col("beyond") <= forest.radius).select("group", "id")
        )
        members = distances.filter(F.col("beyond") > 0)
    small_nodes = (
        union_all([*small_node_dfs, members])
        .repartition("path")
        .sortWithinPartitions("path")
    )
    return union_all(
        [
            *group_dfs,
            small_nodes.mapInArrow(
                _SubtreeBuilder(forest).search, "group long, id long"
            ),
        ]
    )


def _expand_nodes(members: DataFrame, forest: Forest) -> DataFrame:
    percent = forest.similarity_percent
    n_samples = F.floor((100 + F.pmod("path", F.lit(percent))) / percent)
    exploded = members.withColumn("pick", F.explode(F.sequence(F.lit(1), n_samples)))
    position = F.pmod(F.xxhash64("path", "pick"), F.lit(SKETCH_TOKENS)).cast("int")
    token = F.substring("sketch", position + 1, F.lit(1))
    return exploded.select(
        F.xxhash64("path", "pick", token).alias("path"), "id", "sketch"
    )


def _with_cluster_distance(members: DataFrame, n_nodes: int) -> DataFrame:
    """Add `beyond`: the distance outside the node's dense cluster, or to its pivot if none."""

    @F.arrow_udf("long")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _hamming_distance(_to_sketch_matrix(left), _to_sketch_matrix(right))
        )

    distances = members.withColumn("distance", distance("sketch", "pivot")).drop(
        "pivot", "size"
    )
    distances = materialize(distances, "large-node-members")
    near_fraction = F.avg((F.col("distance") <= _DENSE_CLUSTER_RADIUS).cast("int"))
    radius = (
        F.when(near_fraction >= _DENSE_CLUSTER_FRACTION, _DENSE_CLUSTER_RADIUS)
        .otherwise(0)
        .alias("reach")
    )
    cluster_radii = broadcast_if_small(
        distances.groupBy("path").agg(radius), n_nodes, 32
    )
    return distances.join(cluster_radii, "path").withColumn(
        "beyond", F.col("distance") - F.col("reach")
    )


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].reshape(-1, SKETCH_TOKENS)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left != right).view(np.uint64)).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class _SubtreeBuilder:
    """Expands a batch of nodes breadth-first down to their leaves."""

    forest: Forest

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in rebatch_by_key(batches, "path"):
            nodes = nodes.sort_by("id")
            ids = nodes["id"].to_numpy()
            paths = nodes["path"].to_numpy().view(np.uint64)
            left, right = self._near_rows(
                paths, _to_sketch_matrix(nodes["sketch"].combine_chunks())
            )
            labels = _label_components(len(ids), left, right)
            has_match = np.bincount(labels)[labels] > 1
            yield pa.record_batch(
                {"group": ids[labels[has_match]], "id": ids[has_match]}
            )

    def _near_rows(self, paths: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        rows, pairs = np.arange(len(paths)), []
        while len(rows):
            order = np.argsort(paths, kind="stable")
            paths, rows = paths[order], rows[order]
            _, sizes = find_runs(paths)
            is_leaf = sizes <= self.forest.leaf_size
            in_leaf = is_leaf.repeat(sizes)
            pairs += self._compare_leaves(sketches, rows[in_leaf], sizes[is_leaf])
            paths, rows = paths[~in_leaf], rows[~in_leaf]
            pivots, cluster_dist = self._measure(sketches, paths, rows)
            pairs.append(
                np.stack([pivots, rows])[:, cluster_dist <= self.forest.radius]
            )
            paths, rows = self._branch(
                sketches, paths[cluster_dist > 0], rows[cluster_dist > 0]
            )
        return np.concatenate(pairs, axis=1)

    def _compare_leaves(
        self, sketches: np.ndarray, rows: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        positions = positions_in_runs(sizes)
        for offset in range(1, sizes.max(initial=0)):
            right_indices = np.flatnonzero(positions >= offset)
            pairs = rows[np.stack([right_indices - offset, right_indices])]
            yield pairs[
                :,
                _hamming_distance(*sketches.take(pairs, axis=0)) <= self.forest.radius,
            ]

    def _measure(
        self, sketches: np.ndarray, paths: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's pivot and distance outside its dense cluster (to the pivot if none)."""
        starts, sizes = find_runs(paths)
        pivots = rows[starts + (paths[starts] >> 32).astype(np.int64) % sizes].repeat(
            sizes
        )
        distance = _hamming_distance(sketches[rows], sketches[pivots])
        is_dense = (
            np.add.reduceat(distance <= _DENSE_CLUSTER_RADIUS, starts)
            >= _DENSE_CLUSTER_FRACTION * sizes
        )
        return pivots, distance - _DENSE_CLUSTER_RADIUS * is_dense.repeat(sizes)

    def _branch(
        self, sketches: np.ndarray, paths: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        percent = self.forest.similarity_percent
        n_samples = ((100 + paths % percent) // percent).astype(np.int64)
        rows = rows.repeat(n_samples)
        hashes = mix64(
            paths.repeat(n_samples) + positions_in_runs(n_samples).astype(np.uint64)
        )
        return mix64(hashes + sketches[rows, hashes % SKETCH_TOKENS]), rows


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of `count` rows with the lowest row index in its connected component."""
    labels = np.arange(count)
    while (labels[left] != labels[right]).any():
        endpoint_labels = np.stack([labels[left], labels[right]])
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
