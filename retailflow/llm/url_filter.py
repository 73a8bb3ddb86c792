"""Allow or block pages by URL rules, falling back to host reputation when no rule matches.

Trust propagates along links from trusted hosts, since good sites seldom link to spam (Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates backwards from blocked hosts, since links to
spam mostly come from spam (Krishnan and Raj, 2006). Both are personalised PageRank over the host
graph.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.frames import text_or_empty
from retailflow.operators.joins import ROWS_PER_SALT, salted_join, union_all
from retailflow.sources.scratch import IterationCheckpoint, materialize, materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_PARENT_DOMAIN = r"\A[^.]+\.(.+\.[a-z][^.]*)\z"
_STEPS_PER_PASS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(f"A rule allows or blocks a host in lower case: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation.

    A host is blocked if its distrust exceeds its trust by more than `block_above`. Scores are in
    units of one seed, so they are comparable across graph sizes: a seed retains `1 - damping` and
    propagates the rest for `steps` hops. With `link_parents`, a host and its parent domain are
    linked in both directions, so sibling subdomains share reputation.
    """

    damping: float = 0.85
    steps: int = 20
    block_above: float = 0.05
    link_parents: bool = True


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return the `host`, `path`, `rule`, `verdict` and host scores for each page.

    `pages` must have `page_id`, `url` and `html` columns. The longest matching rule wins; ties go
    to the longer host, then to a block rule. Each host's `trust` and `distrust` are seeded with
    the fractions of its pages that rules allow and block. `seeds` adds any number of `host`,
    `trust` and `distrust` rows, such as a blocklist.

    A URL that is null or lacks `://` has an empty host and path. Such pages, like any unreachable
    from a seed, score 0 and are allowed. Null HTML has no links. Duplicate rows are preserved.
    """
    with_rules = _with_matching_rule(_parse_urls(pages).drop("html"), rules)
    hosts = with_rules.groupBy("host").agg(
        F.count("*").alias("pages"),
        (F.count_if(F.col("verdict") == ALLOW) / F.count("*")).alias("trust"),
        (F.count_if(F.col("verdict") == BLOCK) / F.count("*")).alias("distrust"),
    )
    hosts = materialize(hosts, "hosts")
    extra_seeds = [] if seeds is None else [seeds.select("host", "trust", "distrust")]
    edges = host_edges(pages, propagation.link_parents)
    scores = host_reputation(edges, union_all([hosts, *extra_seeds]), propagation)
    scores = hosts.select("host", "pages").join(scores, "host", "left").fillna(0.0)
    scored_pages = salted_join(
        with_rules, scores, "host", ["page_id", "path"], counted_in="pages"
    )
    distrusted = F.col("distrust") - F.col("trust") > propagation.block_above
    verdict = F.coalesce("verdict", F.when(distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def host_edges(pages: DataFrame, link_parents: bool = True) -> DataFrame:
    """Return the distinct (`source`, `target`) edges of the host graph, excluding self-loops."""
    parsed = _parse_urls(pages).filter(F.col("host") != "")
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty("html"), F.lit(_LINKED_HOST))
    )
    edges = parsed.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    edges = edges.withColumn("target", _ascii_lower(F.col("target")))
    if link_parents:
        parent = F.regexp_extract("host", _PARENT_DOMAIN, 1).alias("parent")
        parent_edges = (
            parsed.select("host")
            .distinct()
            .select("host", parent)
            .filter("parent != ''")
        )
        edges = edges.union(parent_edges).union(parent_edges.select("parent", "host"))
    return edges.filter(F.col("source") != F.col("target")).distinct()


@materialized("host-reputation")
def host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` that appears in `edges` or `seeds`.

    A host's score is split evenly across its edges, and dangling nodes do not redistribute theirs.
    Both walks run in one loop, whose state is checkpointed to shared storage every few steps.
    """
    edges = materialize(edges, "host-edges")
    forward = edges.select(
        _walk_key(ALLOW, "source").alias("node"), _walk_key(ALLOW, "target")
    )
    backward = edges.select(_walk_key(BLOCK, "target"), _walk_key(BLOCK, "source"))
    links = forward.union(backward).toDF("node", "next")
    degrees = materialize(
        links.groupBy("node").agg(F.count("*").alias("degree")), "host-degrees"
    )
    # Salt the links of high-degree nodes to avoid skew, and replicate their scores for each salt.
    num_salts = F.ceil(F.col("degree") / ROWS_PER_SALT)
    links = salted_join(links, degrees, "node", ["next"], counted_in="degree")
    links = materialize(
        links.withColumn("lane", F.pmod(F.xxhash64("next"), num_salts)), "host-moves"
    )

    def seed_scores(walk: str, weight_col: str) -> DataFrame:
        restart_score = (1 - propagation.damping) * F.col(weight_col)
        return seeds.select(
            _walk_key(walk, "host").alias("node"), restart_score.alias("score")
        )

    def sum_scores(*dfs: DataFrame) -> DataFrame:
        by_node = union_all(dfs).groupBy("node")
        return by_node.agg(F.sum("score").alias("score"), F.max("lanes").alias("lanes"))

    salt_counts = degrees.select("node", num_salts.alias("lanes"))
    restarts = sum_scores(
        seed_scores(ALLOW, "trust"), seed_scores(BLOCK, "distrust"), salt_counts
    )
    scores = restarts = materialize(restarts, "host-seeds")
    checkpoint = IterationCheckpoint("host-scores")
    for step in range(1, propagation.steps + 1):
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        salted = scores.filter(F.col("score") > 0).withColumn("lane", salt)
        contrib = propagation.damping * F.col("score") / F.col("degree")
        contribs = (
            links.join(salted, ["node", "lane"])
            .select("next", contrib)
            .toDF("node", "score")
        )
        scores = sum_scores(restarts, contribs)
        if step % _STEPS_PER_PASS == 0:
            scores = checkpoint.advance(scores)

    def total_score(walk: str) -> Column:
        walk_score = F.sum(F.when(F.col("node.walk") == walk, F.col("score")))
        return F.round(F.coalesce(walk_score, F.lit(0.0)), 12)

    return scores.groupBy(F.col("node.host").alias("host")).agg(
        total_score(ALLOW).alias("trust"), total_score(BLOCK).alias("distrust")
    )


def _walk_key(walk: str, host_col: str) -> Column:
    return F.struct(F.lit(walk).alias("walk"), F.col(host_col).alias("host"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, i) for i in (1, 2)
    )
    return pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "html"
    )


def _with_matching_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def match_rule(rule: Rule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), outcome)

    sorted_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    with_rules = pages.withColumn(
        "outcome", F.coalesce(*map(match_rule, sorted_rules), no_match)
    )
    return with_rules.select(*pages.columns, "outcome.*")
