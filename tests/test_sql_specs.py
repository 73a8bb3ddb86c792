"""Test that each query matches its SQL spec on realistic, edge-case and empty datasets."""

from functools import partial

import pytest

from retailflow.cli import dataset_queries
from retailflow.session import run_concurrently
from retailflow.sql_specs import load_library_specs
from tests.support.compare import assert_matches_sql

QUERIES = dataset_queries()
SPECS = load_library_specs()

# Queries with columns that SQL cannot express, mapped to (spec name, excluded columns).
PARTIAL_SPECS = {
    "dim_product_upsert": ("dim_product_upsert_details", ["created_at", "updated_at"]),
    "fact_orders": ("fact_orders_content", ["created_at"]),
    "fact_order_items": ("fact_order_items_content", ["item_surrogate_key"]),
    "stream_quarantine": ("stream_quarantine_reasons", ["dlq_timestamp"]),
    "republish_landed_events": ("republish_landed_events_keys", ["message_value"]),
    "refused_send_recovery": ("refused_send_outcomes", ["dead_letter"]),
    "publish_events": (
        "publish_events_routing",
        ["message_value", "kafka_partition", "kafka_offset"],
    ),
}


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() & SPECS.keys() | PARTIAL_SPECS.keys())
)
def test_query_matches_sql_spec(spark, datasets, name):
    spec, excluded_columns = PARTIAL_SPECS.get(name, (name, []))
    is_report = QUERIES[name].__module__ == "retailflow.reports.queries"

    def check(data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir).drop(*excluded_columns)
        assert_matches_sql(result, data_dir, SPECS[spec], ordered=is_report)

    run_concurrently(spark, *(partial(check, data_dir) for data_dir in datasets))
