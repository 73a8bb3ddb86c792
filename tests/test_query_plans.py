"""Check physical plans for scalability problems that results on small datasets cannot reveal."""

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrame

from retailflow.cli import dataset_queries
from retailflow.operators.dedupe import distinct_events, latest_per_key
from retailflow.operators.joins import anti_join_history
from retailflow.registry import AUDITS, REPORTS
from retailflow.reports import sales
from retailflow.sources import topics
from retailflow.sources.dataset import Dataset
from retailflow.sources.lake import Lake
from tests.support.shop import purchase

QUERIES = dataset_queries()
SINGLE_PLAN_ANALYSES = [
    "session_summary",
    "ordered_session_funnel",
    "channel_attribution",
    "abandoned_carts",
    "product_conversion",
    "ab_test_significance",
    "star_revenue_rollup",
]
# These run their final step in a single partition, after aggregating to one row per day or category.
SINGLE_PARTITION_QUERIES = {
    "daily_revenue_growth",
    "month_to_date_revenue",
    "category_contribution",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def extract_plan_details(plan: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE))


@pytest.mark.parametrize("name", [*REPORTS, *AUDITS, *SINGLE_PLAN_ANALYSES])
def test_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, shop_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, shop_dir), capsys)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert ("SinglePartition" in plan) == (name in SINGLE_PARTITION_QUERIES)


def test_report_uses_predicate_pushdown_and_column_pruning(spark, shop_dir, capsys):
    plan = get_query_plan(QUERIES["city_revenue"](spark, shop_dir), capsys)
    pushed_filters = extract_plan_details(plan, "PushedFilters")
    read_schema = extract_plan_details(plan, "ReadSchema")
    assert "EqualTo(payment.status,success)" in pushed_filters
    assert "GreaterThanOrEqual(timestamp,2025-02-28)" in pushed_filters
    assert "payment:struct<status:string>" in read_schema
    assert "items" not in read_schema and "latitude" not in read_schema


def test_lake_report_prunes_date_partitions(spark, dataset_of, tmp_path, capsys):
    lake = Lake(spark, str(tmp_path))
    lake.processed("purchases").append(dataset_of(purchase()).purchases())
    plan = get_query_plan(sales.payment_methods(lake, dt.date(2025, 3, 20)), capsys)
    assert ">= 2025-03-13" in extract_plan_details(plan, "PartitionFilters")


def test_partial_deduplication_runs_before_shuffle(spark, shop_dir, capsys):
    activity = Dataset(spark, shop_dir).activity()
    for df in (
        distinct_events(activity, ["user_id"]),
        latest_per_key(activity, ["user_id"]),
    ):
        plan = get_query_plan(df, capsys)
        assert "row_number(), 1, Partial" in plan
        assert plan.count("hashpartitioning") == 1


def test_anti_join_broadcasts_small_key_sets_or_deduplicates_history(
    spark, shop_dir, capsys
):
    def get_plan_operators(session) -> list[str]:
        data = Dataset(session, shop_dir)
        unmatched = anti_join_history(
            data.accounts(), data.landed_activity(), ["user_id"]
        )
        return re.findall(
            r"^\(\d+\) (HashAggregate|\w+Join)", get_query_plan(unmatched, capsys), re.M
        )

    assert get_plan_operators(spark)[0] == "BroadcastHashJoin"
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert get_plan_operators(no_broadcast_session)[0] == "HashAggregate"


def test_filter_on_decoded_fields_does_not_reparse_json(spark, shop_dir, capsys):
    purchases = Dataset(spark, shop_dir).unlanded_purchases()
    filtered = purchases.where(
        "payment_status = 'success' AND date IS NOT NULL AND tax > 0"
    )
    parse_counts = [
        get_query_plan(df, capsys).count("from_json") for df in (purchases, filtered)
    ]
    assert 0 < parse_counts[0] == parse_counts[1]


def test_unordered_kafka_write_does_not_shuffle(spark, awkward_dir, capsys):
    messages = Dataset(spark, awkward_dir).topics.read("purchases")
    assert "Exchange" not in get_query_plan(
        topics.to_kafka_rows(messages, in_order=False), capsys
    )


def test_top_customers_filters_history_before_ranking(spark, shop_dir, capsys):
    QUERIES["top_customers"](spark, shop_dir).explain()
    plan = capsys.readouterr().out
    above, below = re.split(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit", plan
    )
    assert "LeftSemi" not in above and below.count("LeftSemi") == 2
