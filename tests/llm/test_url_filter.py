import random

import numpy as np
import pytest

from retailflow.llm import queries, url_filter
from retailflow.llm.frames import read_table
from retailflow.llm.url_filter import ALLOW, BLOCK, PropagationConfig, Rule
from tests.llm.support import PAGE_SCHEMA, create_df, write_corpus
from tests.support.compare import assert_matches_sql, collect_sorted_tuples

SEED_SCHEMA = "host string, trust double, distrust double"
EDGE_CASE_URLS = [
    *(None, "", "example.com/en/", "://", "http://com", "http://com/", "http://xcom/"),
    *(
        "HTTP://WWW.Example.COM/en/x?y#z",
        "http://www.example.com/EN/",
        "http://a.example.com/en",
    ),
    *(
        "http://wwww.example.com/en/",
        "http://badexample.com/en/",
        "http://example.com:80/en/",
    ),
    *(
        "http://É.net/es/",
        "http://a.net?/fr/",
        "http://a.net#/fr/",
        "a://b.net/fr/c://d.com/",
    ),
    "http://a.net/es/\nnext",
]


def make_page_with_links(host: str, *targets: str, path: str = "/") -> tuple[str, str]:
    return f"http://{host}{path}", "".join(
        f'<a href="https://{target}/x">' for target in targets
    )


def test_rules_match_reference_sql(spark, tmp_path, corpus_dir, specs):
    corpus_urls = [
        url
        for (url,) in collect_sorted_tuples(
            read_table(spark, corpus_dir, "pages"), "url"
        )
    ]
    data_dir = write_corpus(tmp_path, pages=enumerate(corpus_urls + EDGE_CASE_URLS))
    verdicts_df = queries.url_verdicts(spark, data_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "nvl2(rule, verdict, null) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, data_dir, specs["url_rule_matches"])
    assert set(
        collect_sorted_tuples(verdicts_df.filter("rule IS NULL"), "verdict")
    ) == {(ALLOW,), (BLOCK,)}


def test_scores_match_matrix_iteration_with_salted_hubs(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "ROWS_PER_SALT", 4)
    rng = random.Random(0)
    adjacency = np.zeros((30, 30))
    for source, target in [rng.sample(range(25), 2) for _ in range(40)]:
        adjacency[source, target] = 1
    adjacency[0, 1:20] = adjacency[5:28, 1] = 1
    seeds = np.zeros((2, 30))
    seeds[0, [0, 3, 29]], seeds[1, [1, 3]] = [1, 0.5, 1], [1, 0.25]
    expected = []
    for matrix, seed in zip((adjacency, adjacency.T), seeds):
        score = 0.15 * seed
        for _ in range(7):
            score = (
                0.15 * seed + 0.85 * (score / matrix.sum(axis=1).clip(min=1)) @ matrix
            )
        expected.append(score)
    edges = [
        (f"{source:02}", f"{target:02}") for source, target in np.argwhere(adjacency)
    ]
    reputation_df = url_filter.host_reputation(
        spark.createDataFrame(edges, "source string, target string"),
        spark.createDataFrame(
            [
                (f"{n:02}", *seed_scores)
                for n, seed_scores in enumerate(seeds.T.tolist())
            ],
            SEED_SCHEMA,
        ),
        PropagationConfig(steps=7),
    )
    scores = np.array([row[1:] for row in collect_sorted_tuples(reputation_df)])
    assert scores.T == pytest.approx(np.array(expected), abs=1e-11)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_linked_from_trusted_hosts(
    spark,
):
    verdict_by_page = {
        make_page_with_links("good.test", "vouched.test"): ALLOW,
        make_page_with_links("spam.test", "victim.test"): BLOCK,
        make_page_with_links("victim.test"): ALLOW,
        make_page_with_links("vouched.test", "spam.test"): ALLOW,
        make_page_with_links("farm.test", "LISTED.test", "farm.test"): BLOCK,
        make_page_with_links("feeder.test", "farm.test"): BLOCK,
        make_page_with_links("spam.test", path="/fine/page"): ALLOW,
        make_page_with_links("spam.test", path="/other"): BLOCK,
        ("http://alone.test/", None): ALLOW,
        (None, '<a href="http://spam.test/">'): ALLOW,
    }
    rules = [
        Rule(ALLOW, "good.test"),
        Rule(BLOCK, "spam.test"),
        Rule(ALLOW, "spam.test", "/fine/"),
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(verdict_by_page)]
    verdicts_df = url_filter.classify_pages(
        create_df(spark, [*rows, rows[0], (None, None, None)], PAGE_SCHEMA),
        [Rule(ALLOW, "spam.test"), *rules],
        spark.createDataFrame([("listed.test", None, 1.0)], SEED_SCHEMA),
        PropagationConfig(steps=4),
    )
    expected = [(None, ALLOW), (0, ALLOW), *enumerate(verdict_by_page.values())]
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict") == expected


def test_edges_come_from_anchors_and_parent_domains(spark):
    html = """<A class=x HREF = //b.test>, <a href='HTTP://c.test?x'>, <a href="/local">,
        <img src="http://d.test/">, <a data-href="http://e.test/">, <a href="http://b.test/2">"""
    pages_df = create_df(
        spark,
        [(1, "http://www.a.test/", html), (2, "http://10.0.0.1/", "")],
        PAGE_SCHEMA,
    )
    assert collect_sorted_tuples(url_filter.host_edges(pages_df)) == [
        ("a.test", "www.a.test"),
        *(("www.a.test", target) for target in ("a.test", "b.test", "c.test")),
    ]


def test_empty_pages_and_rules_return_no_verdicts(spark):
    assert url_filter.classify_pages(
        create_df(spark, [], PAGE_SCHEMA), [], None, PropagationConfig(steps=1)
    ).isEmpty()
    with pytest.raises(ValueError):
        Rule("maybe", "a.test")
