"""Test that skew-resistant operators match their naive reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.operators import baskets, graph, joins
from retailflow.operators.timeline import Timeline, following, preceding, running_sum
from tests.support import brute_force
from tests.support.compare import collect_sorted_tuples
from tests.support.shop import create_df


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_timeline_matches_window_partitioned_by_key(spark, slice_width):
    rng = random.Random(slice_width)
    keys = ["a", "a", "b", None]
    values = [None] * 8 + [-1, 2, 5]
    rows = [(rng.choice(keys), time, rng.choice(values)) for time in range(300)]
    history = create_df(spark, rows, "key string, time int, value int")
    timeline = Timeline(["key"], ["time"], F.floor(F.col("time") / slice_width))
    annotated = timeline.annotate(
        history,
        so_far=running_sum("value"),
        before=preceding("value"),
        after=following("value"),
    )
    window = Window.partitionBy("key").orderBy("time")
    expected = history.withColumns(
        {
            "so_far": F.sum("value").over(window),
            "before": F.last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.first("value", True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert collect_sorted_tuples(annotated) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = ["hot"] * 90 + [None] * 40 + ["unmatched"] * 30 + ["warm"] * 20 + ["cold"]
    df = create_df(spark, list(enumerate(keys)), "id int, key string")
    lookup = create_df(
        spark, enumerate(["hot", "hot", "warm", "cold", None]), "value int, key string"
    )
    salted = joins.salted_join(df, lookup, "key", ["id"], how, rows_per_salt=5)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        df.join(lookup, "key", how)
    )


@pytest.mark.parametrize("counted_in", [None, "count"])
def test_salted_join_distributes_hot_key_across_partitions(spark, counted_in):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(20_000).selectExpr("id", "if(id < 15000, 0, id) as key")
    counts = df.groupBy("key").count()
    joined = joins.salted_join(
        df, counts, "key", ["id"], rows_per_salt=100, counted_in=counted_in
    )
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize("rows_per_salt", [10, 10_000], ids=["salted", "plain"])
def test_connected_components_handles_chain_and_star_graphs(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(graph, "ROWS_PER_SALT", rows_per_salt)
    rng = random.Random(3)
    edges = [(f"chain{step}", f"chain{step + 1}") for step in range(150)]
    edges += [("", f"leaf{leaf}") for leaf in range(100)] + [("alone", "alone")]
    edges += [(f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(110)]
    labelled = collect_sorted_tuples(
        graph.connected_components(create_df(spark, edges * 2, "a string, b string"))
    )
    members = defaultdict(set)
    for node, component in labelled:
        members[component].add(node)
    assert set(map(frozenset, members.values())) == brute_force.components(edges)
    assert len(labelled) == sum(map(len, members.values()))


def test_page_rank_converges_with_rank_sinks_and_dangling_nodes(spark):
    rng = random.Random(5)
    nodes = list(range(40))
    weights = {tuple(rng.sample(range(30), 2)): rng.randint(1, 9) for _ in range(45)}
    weights |= {(0, 31): 50, (31, 32): 1, (32, 31): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores = graph.page_rank(
        create_df(spark, zip(nodes), "node int"),
        create_df(spark, edges, "source int, target int, weight long"),
    )
    assert dict(collect_sorted_tuples(scores)) == pytest.approx(
        brute_force.page_rank(nodes, edges), rel=1e-3
    )


@pytest.mark.parametrize("tile_items", [2, 8, 1000])
def test_frequent_pairs_match_brute_force_counts(spark, tile_items):
    rng = random.Random(tile_items)
    sizes = [rng.randint(1, 5) for _ in range(200)] + [40, 40, 70, 150]
    itemsets = [sorted(rng.sample(range(300), size)) for size in sizes]
    item_counts = Counter(itertools.chain(*itemsets))
    pair_counts = Counter(
        pair for items in itemsets for pair in itertools.combinations(items, 2)
    )
    rows = [(basket, item) for basket, items in enumerate(itemsets) for item in items]
    result = baskets.find_frequent_pairs(
        create_df(spark, rows, "basket int, item int"), tile_items
    )
    assert collect_sorted_tuples(result) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )
