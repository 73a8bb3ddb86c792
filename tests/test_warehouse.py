import datetime as dt
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pytest

from retailflow.operators import joins
from retailflow.plans import queries as plans
from retailflow.schemas import PROCESSED_PURCHASE
from retailflow.sources.catalog import scratch_database
from retailflow.sources.dataset import Dataset, LandedEvents
from retailflow.sources.tables import empty_frame
from retailflow.warehouse import (
    dimensions,
    facts,
    loads,
    model,
    queries,
    rollup,
    updates,
)
from retailflow.warehouse.colocation import ColocatedFacts
from retailflow.warehouse.store import PrimaryKeyViolation, Warehouse
from tests.support import shop, traffic
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.shop import activity, at, line, purchase


def test_star_schema_load_is_idempotent_for_catalog_tables(
    spark, tmp_path, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    with scratch_database(spark) as database:

        def load_and_collect() -> list:
            warehouse = Warehouse(spark, str(tmp_path), database)
            loads.load_star(warehouse, dataset, dataset.accounts(), dataset.products())
            table_names = [table.name for table in model.STAR_TABLES]
            tables = {name: spark.table(f"{database}.{name}") for name in table_names}
            tables["fact_orders"] = tables["fact_orders"].drop("created_at")
            return [collect_sorted_tuples(df) for df in tables.values()]

        first_load = load_and_collect()
        assert all(first_load) and load_and_collect() == first_load
        assert (
            len(
                spark.sql(f"SHOW TABLES IN {database}")
                .filter("NOT isTemporary")
                .collect()
            )
            == 9
        )
        description = spark.sql(f"DESCRIBE {database}.fact_orders").collect()
        column_types = {row[0]: row[1] for row in description}
        assert (column_types["order_id"], column_types["tax"]) == (
            "varchar(50)",
            "decimal(10,2)",
        )


def test_incremental_update_matches_full_load(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(facts, "_COLLISION_BITS", 58)
    dataset = Dataset(spark, awkward_dir)
    since = dt.date(2025, 3, 1)
    all_events = LandedEvents(dataset.landed())
    seeds = (dataset.accounts(), dataset.products())
    rebuilt, updated = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("rebuilt", "updated")
    )
    loads.load_star(rebuilt, all_events, *seeds)
    loads.load_star(updated, all_events.sent(before=since), *seeds)

    def collect_tables(warehouse: Warehouse) -> dict[str, list]:
        tables = {table.name: warehouse.read(table) for table in model.STAR_TABLES}
        for name in ("rejected/fact_orders", "rejected/fact_user_activity"):
            tables[name] = spark.read.parquet(f"{warehouse.root}/{name}")
        ignored_columns = ("created_at", "updated_at", "item_surrogate_key")
        comparable_tables = {
            name: df.drop(*ignored_columns) for name, df in tables.items()
        }
        return {
            name: sorted(map(str, collect_rows(df)))
            for name, df in comparable_tables.items()
        }

    expected = collect_tables(rebuilt)
    matching_tables = [
        name for name, rows in collect_tables(updated).items() if rows == expected[name]
    ]
    assert matching_tables == ["dim_date"]
    for _ in range(2):
        updates.update_star(updated, dataset, since)
        assert collect_tables(updated) == expected
        updated.check_keys()


def test_incremental_update_does_not_shuffle_existing_events(spark, tmp_path):
    spark = traffic.session_without_broadcast_joins(spark)
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.table(model.FACT_USER_ACTIVITY)
    table.append(
        facts.activity_facts(traffic.generate_large_activity_df(spark, 0, 20_000))
    )
    recent_df = traffic.generate_large_activity_df(spark, 19_950, 20_050)
    merge = partial(
        updates.merge_events,
        warehouse,
        recent_df,
        empty_frame(spark, PROCESSED_PURCHASE),
    )
    io_bytes = traffic.measure_shuffle_and_output_bytes(spark, merge)
    assert collect_sorted_tuples(table.read(), "origin.kafka_offset") == list(
        zip(range(20_050))
    )
    assert 0 < io_bytes / traffic.get_parquet_size_bytes(table.path) < 0.5


def test_activity_load_shuffles_only_duplicate_events(spark, tmp_path):
    spark = traffic.session_without_broadcast_joins(spark)
    source_df = traffic.generate_large_activity_df(spark, 0, 20_000).union(
        traffic.generate_large_activity_df(spark, 0, 100)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    events = SimpleNamespace(activity=lambda: source_df)
    io_bytes = traffic.measure_shuffle_and_output_bytes(
        spark, lambda: loads.load_activity(warehouse, events)
    )
    table = warehouse.table(model.FACT_USER_ACTIVITY)
    assert table.read().count() == 20_000
    assert 1 < io_bytes / traffic.get_parquet_size_bytes(table.path) < 1.6


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_deduplication_keeps_first_event_regardless_of_prefilter_saturation(
    dataset_of, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    events = [
        activity(event_id=f"e{n % 90:02}", session_duration_sec=n) for n in range(130)
    ]
    deduped_df = facts.activity_facts(
        dataset_of(*events, activity(event_id=None)).activity()
    )
    expected = [(f"e{n:02}", n) for n in range(90)]
    assert (
        collect_sorted_tuples(deduped_df, "event_id", "session_duration_sec")
        == expected
    )


def test_rows_with_invalid_ids_are_rejected_with_a_reason(spark, tmp_path, dataset_of):
    events = dataset_of(
        purchase(order_id=None), purchase(event_id="e" * 51), activity(event_id=None)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_sorted_tuples(loads.load_orders(warehouse, events), "reason") == [
        ("event_id is too long",),
        ("order_id is missing",),
    ]
    assert collect_sorted_tuples(loads.load_activity(warehouse, events), "reason") == [
        ("event_id is missing",)
    ]


@pytest.mark.parametrize("user_ids", [["ann", "ann"], [None]])
def test_check_keys_raises_on_duplicate_or_null_primary_keys(spark, tmp_path, user_ids):
    warehouse = Warehouse(spark, str(tmp_path))
    users_table = warehouse.table(model.DIM_USER)
    users_table.append(shop.create_df(spark, zip(user_ids), users_table.schema))
    with pytest.raises(PrimaryKeyViolation, match="dim_user"):
        warehouse.check_keys()


def test_product_audit_timestamps_update_only_on_change(spark, tmp_path):
    catalog_fields = {
        "created_at": shop.NOON,
        "updated_at": shop.NOON,
        "base_price": Decimal(10),
    }
    line_items = [line("same"), line("dearer", price=11.005), line("new")]
    data_dir = shop.write_dataset(
        tmp_path / "data",
        product_catalog=[
            line(product_id) | catalog_fields
            for product_id in ("same", "dearer", "unsold")
        ],
        purchases=shop.landed([purchase(items=line_items)]),
    )
    merged_df = queries.dim_product_upsert(spark, data_dir, str(tmp_path))
    assert {
        row["product_id"]: (
            row["action"],
            row["created_at"] > shop.NOON,
            row["updated_at"] > shop.NOON,
        )
        for row in collect_rows(merged_df)
    } == {
        "same": ("unchanged", False, False),
        "unsold": ("unchanged", False, False),
        "dearer": ("updated", False, True),
        "new": ("inserted", True, True),
    }
    stored_rows = collect_sorted_tuples(merged_df.drop("action"))
    rerun_df = queries.dim_product_upsert(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(rerun_df.drop("action")) == stored_rows


def test_paid_order_moves_to_new_date_partition_and_ignores_replays(
    spark, tmp_path, dataset_of
):
    table = facts.order_state_table(spark, str(tmp_path))
    pending = purchase(0, "pending", order_id="o")
    paid = purchase(24 * 60, order_id="o")
    steps = [
        (pending, "inserted"),
        (paid, "updated"),
        (paid, "unchanged"),
        (pending, "unchanged"),
    ]
    for event, expected_action in steps:
        merge_plan_df = facts.merge_order_states(table, dataset_of(event).purchases())
        assert collect_sorted_tuples(merge_plan_df, "action") == [(expected_action,)]
    assert collect_sorted_tuples(table.read(), "order_id", "payment_status") == [
        ("o", "success")
    ]


@pytest.mark.parametrize("collision_bits", [facts._COLLISION_BITS, 60])
def test_surrogate_keys_stay_unique_when_hashes_collide(
    spark, shop_dir, monkeypatch, collision_bits
):
    monkeypatch.setattr(facts, "_COLLISION_BITS", collision_bits)
    order_items_df = facts.line_facts(
        facts.current_orders(Dataset(spark, shop_dir).purchases())
    )
    keys = [
        key for (key,) in collect_sorted_tuples(order_items_df, "item_surrogate_key")
    ]
    assert len(set(keys)) == len(keys) > 1000
    assert min(keys) > 0


def test_late_event_does_not_override_newer_noop_update(spark, tmp_path, dataset_of):
    warehouse = Warehouse(spark, str(tmp_path))
    for days, segment in [(0, "vip"), (2, "vip"), (1, "new")]:
        events = dataset_of(activity(days * 24 * 60, user_segment=segment))
        updates.update_star(warehouse, events, shop.NOON.date())
    assert collect_sorted_tuples(warehouse.read(model.DIM_USER), "user_segment") == [
        ("vip",)
    ]
    assert collect_sorted_tuples(warehouse.read(model.DIM_DATE), "day_of_month") == [
        (20,),
        (21,),
        (22,),
    ]


def test_orders_are_ranked_once_for_both_fact_tables(
    spark, tmp_path, dataset_of, monkeypatch
):
    calls = []
    original_current_orders = facts.current_orders
    monkeypatch.setattr(
        facts,
        "current_orders",
        lambda df: calls.append(df) or original_current_orders(df),
    )
    loads.load_star(Warehouse(spark, str(tmp_path)), dataset_of(purchase()))
    assert len(calls) == 1


def test_returning_to_previous_segment_creates_new_scd2_version(dataset_of):
    observations = [
        (0, "new"),
        (1, "new"),
        (2, "new"),
        (2, "vip"),
        (3, None),
        (200, "new"),
    ]
    dataset = dataset_of(
        *(activity(minutes, user_segment=segment) for minutes, segment in observations)
    )
    assert collect_sorted_tuples(dimensions.segment_history(dataset.activity())) == [
        ("ann", 1, "new", at(0), at(2), False),
        ("ann", 2, "vip", at(2), at(200), False),
        ("ann", 3, "new", at(200), None, True),
    ]


def test_rollup_distinguishes_subtotals_from_unknown_products(spark, dataset_of):
    dataset = dataset_of(purchase(items=[line(), line(), line("unlisted")]), purchase())
    catalog_df = shop.create_df(
        spark, [line(category="Home")], model.DIM_PRODUCT.schema
    )
    march = dt.date(2025, 3, 1)
    assert collect_sorted_tuples(
        rollup.revenue_rollup(dataset.purchases(), catalog_df)
    ) == [
        (1, "USD", None, None, None, 54.0, 6, 2),
        (2, "USD", march, None, None, 54.0, 6, 2),
        (3, "USD", march, None, None, 18.0, 2, 1),
        (3, "USD", march, "Home", None, 36.0, 4, 2),
        (4, "USD", march, None, None, 18.0, 2, 1),
        (4, "USD", march, "Home", "Potter", 36.0, 4, 2),
    ]


def test_lookup_reads_one_bucket_after_bucket_count_changes(
    spark, tmp_path, dataset_of
):
    dataset = dataset_of(
        *(purchase(user_id=f"u{n % 20}", order_id=f"o{n}") for n in range(40))
    )
    for num_buckets in (8, 5):
        assert (
            queries.colocate_facts(
                spark, dataset.root, str(tmp_path), num_buckets
            ).count()
            == 20
        )
    colocated = ColocatedFacts(spark, str(tmp_path))
    orders_df = colocated.look_up(model.FACT_ORDERS, "u3")
    order_items_df = colocated.look_up(model.FACT_ORDER_ITEMS, "o23")
    assert collect_sorted_tuples(orders_df, "order_id") == [("o23",), ("o3",)]
    assert collect_sorted_tuples(order_items_df, "user_id") == [("u3",)]
    assert len(orders_df.inputFiles()) == len(order_items_df.inputFiles()) == 1


class RecordingTarget:
    """Fake database target that records staged rows and transactions."""

    def __init__(self, refusing: bool = False):
        self.refusing = refusing
        self.transactions = []
        self.staged = {}

    def append(self, table: str, df) -> None:
        if self.refusing:
            raise ConnectionError
        self.staged[table] = collect_rows(df)

    def execute(self, statements: list[str]) -> None:
        self.transactions.append(statements)

    def verbs(self) -> list[set[str]]:
        return [
            {statement.split()[0] for statement in txn} for txn in self.transactions
        ]


def test_external_warehouse_daily_load_is_atomic(spark, dataset_of):
    dataset = dataset_of(purchase(), purchase(-24 * 60))
    target = RecordingTarget()
    load = partial(
        plans.external_warehouse_load, spark, dataset.root, day=shop.NOON.date()
    )
    assert collect_sorted_tuples(
        load(target=target), "table_name", "staged_rows", "executed"
    ) == [
        ("retail.category_performance", 1, True),
        ("retail.daily_sales", 1, True),
        ("retail.funnel_metrics", 0, True),
    ]
    assert target.verbs() == [{"CREATE"}, {"DELETE", "INSERT"}, {"DROP"}]
    delete_sql, insert_sql, *other_statements = target.transactions[1]
    assert delete_sql == "DELETE FROM retail.daily_sales WHERE date = DATE '2025-03-20'"
    ((sales_row,),) = (
        rows for table, rows in target.staged.items() if table in insert_sql
    )
    assert sales_row["gross_revenue"] == Decimal("20.00") and len(other_statements) == 4

    with pytest.raises(ConnectionError):
        load(target=(failing_target := RecordingTarget(refusing=True)))
    assert failing_target.verbs() == [{"CREATE"}, {"DROP"}]
    assert collect_sorted_tuples(load(), "executed") == [(False,)] * 3
