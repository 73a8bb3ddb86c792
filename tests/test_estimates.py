"""Tests that approximate queries match exact results within their documented error bounds."""

import pytest

from retailflow.behavior import queries
from retailflow.behavior.statistics import PERCENTILES
from retailflow.sql_specs import load_library_specs
from tests.support import brute_force
from tests.support.compare import collect_rows, query_rows

SPECS = load_library_specs()


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_audience_estimates_are_within_four_percent(spark, data_dir):
    key_columns = ("grain", "period_start", "country_code")
    estimated = index_by_key(
        collect_rows(queries.approx_audience_rollup(spark, data_dir)), *key_columns
    )
    exact = index_by_key(
        query_rows(data_dir, SPECS["exact_audience_by_period"]), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        for column in ("users", "sessions"):
            assert row[column] == pytest.approx(exact[key][column], rel=0.04)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    key_columns = ("month_start", "payment_currency")
    estimated = index_by_key(
        collect_rows(queries.approx_order_value_percentiles(spark, data_dir)),
        *key_columns
    )
    exact = index_by_key(
        query_rows(data_dir, SPECS["sorted_order_values"]), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        totals = exact[key]["totals"]
        count = len(totals)
        assert row["purchase_count"] == count
        assert (row["min_total"], row["max_total"]) == (totals[0], totals[-1])
        for column, quantile in PERCENTILES.items():
            ranks = [
                rank
                for rank, total in enumerate(totals, start=1)
                if total == row[column]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 1000 + 1
            )


def test_navigation_rank_matches_reference_pagerank_within_tolerance(spark, data_dir):
    views = [
        tuple(row.values()) for row in query_rows(data_dir, SPECS["product_page_moves"])
    ]
    edges = [view for view in views if view[0] not in (None, view[1])]
    expected_scores = brute_force.page_rank(
        sorted({target for _, target, _ in views}), edges
    )
    ranked_rows = collect_rows(queries.product_navigation_rank(spark, data_dir))
    assert {row["product_id"]: row["score"] for row in ranked_rows} == pytest.approx(
        expected_scores, rel=1e-3
    )
    for row in ranked_rows:
        assert row["moves_out"] == sum(
            weight for source, _, weight in edges if source == row["product_id"]
        )
        assert row["moves_in"] == sum(
            weight for _, target, weight in edges if target == row["product_id"]
        )
