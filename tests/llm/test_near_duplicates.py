import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from retailflow.llm import near_duplicates, queries
from retailflow.llm.chosen_path import Forest, candidate_groups
from retailflow.llm.near_duplicates import SimilarityConfig
from retailflow.llm.shingles import sketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    generate_text,
)
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, collect_sorted_tuples


def brute_force_deduplicate(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    component_ids = {
        node: min(component)
        for component in brute_force.components(edges)
        for node in component
    }
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build a near-threshold cluster, a long chain, a shared passage, duplicates and edge cases."""
    rng = random.Random(0)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    unique_words = [f"w{n}" for n in range(200)]
    corpus = [
        *(
            replace_random_words(rng, original, rng.choice([1, 1, 2, 3, 5, 9, 12]))
            for _ in range(300)
        ),
        *(f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)),
        *(
            " ".join(unique_words[start:end])
            for start, end in [(0, 51), (0, 41), (99, 150), (99, 139)]
        ),
        *chain,
        *[passage.upper()] * 50,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(5),
        SimilarityConfig(2, Forest(task_node_size=150), block_shingles=15_000),
    ],
    ids=["defaults", "crowds larger than a task"],
)
def test_components_match_brute_force(spark, texts, similarity):
    labelled_df = near_duplicates.label_duplicates(
        create_df(spark, enumerate(texts)), similarity
    )
    assert collect_sorted_tuples(labelled_df) == brute_force_deduplicate(
        texts, similarity.shingle_words
    )


def test_large_cluster_forms_one_component_including_transitive_matches(spark):
    rng = random.Random(2)
    original = " ".join(f"w{n}" for n in range(300))
    cluster = [replace_random_words(rng, original, 1) for _ in range(3_000)]
    anchors = [replace_random_words(rng, original, 12) for _ in range(10)]
    transitive_matches = [replace_random_words(rng, anchor, 12) for anchor in anchors]
    non_matches = [replace_random_words(rng, original, 24) for _ in range(10)]
    documents_df = create_df(
        spark, enumerate(cluster + anchors + transitive_matches + non_matches)
    )
    labelled_df = near_duplicates.label_duplicates(documents_df, SimilarityConfig(2))
    expected = [(n, 0 if n < 3_020 else n) for n in range(3_030)]
    assert collect_sorted_tuples(labelled_df, "doc_id", "component_id") == expected


def test_components_match_reference_sql(spark, corpus_dir, specs):
    components_df = queries.near_duplicate_components(spark, corpus_dir)
    assert_matches_sql(components_df, corpus_dir, specs["near_duplicate_components"])


def test_pairs_exactly_at_the_threshold_reach_the_target_recall(spark):
    hash_pools = np.random.default_rng(0).integers(0, 2**64, (5_000, 100), np.uint64)
    sketches = [
        sketch(hashes) for pool in hash_pools for hashes in (pool[:90], pool[10:])
    ]
    sketches_df = spark.createDataFrame(
        pa.table({"id": range(len(sketches)), "sketch": sketches})
    )
    groups = defaultdict(set)
    for group_id, member_id in collect_sorted_tuples(
        candidate_groups(sketches_df, Forest()).distinct()
    ):
        groups[group_id].add(member_id)
    assert all(
        members == {group_id, group_id + 1} for group_id, members in groups.items()
    )
    assert len(groups) >= Forest().recall * len(hash_pools)
    assert Forest(recall=0.9).trees < Forest().trees < Forest(depth=12).trees
    assert Forest(similarity_percent=100).trees == 1


def test_drop_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 400_000)
    repeated_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    expected_rows = [
        (1, long_text),
        (5, repeated_text),
        (None, null_id_text),
        (7, generate_text(rng, 50)),
    ]
    expected_rows += [(8, None), (9, " "), (9, " ")]
    duplicate_rows = [
        (2, replace_random_words(rng, long_text, 99)),
        (5, repeated_text),
        (5, repeated_text),
        (7, repeated_text),
    ]
    duplicate_rows += [(None, null_id_text), (None, repeated_text.upper())]
    result_df = near_duplicates.drop_duplicates(
        create_df(spark, duplicate_rows + expected_rows)
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        create_df(spark, expected_rows)
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicates.label_duplicates(create_df(spark, [])).isEmpty()
