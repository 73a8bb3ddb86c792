import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from retailflow.period import Period
from retailflow.plans import curation
from retailflow.sources.dataset import Dataset
from retailflow.sources.lake import Lake
from retailflow.warehouse import loads, model
from retailflow.warehouse.store import Warehouse
from tests.support import shop
from tests.support.compare import collect_sorted_tuples
from tests.support.shop import activity, purchase

MINUTES_PER_DAY = 24 * 60
DAYS = [dt.date(2025, 3, day) for day in (20, 21, 22)]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")


def list_sales_files(root: str, day: dt.date) -> list[Path]:
    return sorted(Path(root).rglob(f"daily_sales/date={day}/*.snappy.parquet"))


def test_rerun_overwrites_only_target_partition_even_when_result_is_empty(
    dataset_of, lake, warehouse
):
    duplicate_purchase = purchase()
    dataset = dataset_of(
        duplicate_purchase,
        duplicate_purchase,
        purchase(event_id=None),
        purchase(MINUTES_PER_DAY),
    )
    curation.run_daily(dataset, lake, warehouse, DAYS[1])
    for _ in range(2):
        report_df = curation.run_daily(dataset, lake, warehouse, DAYS[0])
        assert ("daily_sales", 3, 1, 1, 1, 40.0) in collect_sorted_tuples(report_df)
        sales_df = warehouse.read(model.DAILY_SALES)
        assert collect_sorted_tuples(sales_df, "date", "orders") == [
            (DAYS[0], 2),
            (DAYS[1], 1),
        ]

    curation.run_daily(dataset_of(purchase(status="failed")), lake, warehouse, DAYS[0])
    for sales_df in (
        warehouse.read(model.DAILY_SALES),
        curation.SALES.table(lake).read(),
    ):
        assert collect_sorted_tuples(sales_df, "date", "orders") == [(DAYS[1], 1)]


def test_values_overflowing_warehouse_types_load_as_null(dataset_of, lake, warehouse):
    invalid_geo = shop.GEO | {"country_code": "XYZ"}
    bounces = [activity(is_bounce=True) for _ in range(10)]
    dataset = dataset_of(
        purchase(order_total=1e9, discount_amount=1.005, geo=invalid_geo), *bounces
    )
    curation.curate(dataset, lake, DAYS[:1], warehouse)
    columns = ("country_code", "gross_revenue", "avg_order_value", "total_discounts")
    assert collect_sorted_tuples(warehouse.read(model.DAILY_SALES), *columns) == [
        (None, Decimal(10**9), None, Decimal("1.01"))
    ]
    assert collect_sorted_tuples(
        warehouse.read(model.FUNNEL_METRICS), "bounces", "bounce_rate"
    ) == [(10, None)]


def test_interrupted_backfill_resumes_from_pending_days(dataset_of, lake, monkeypatch):
    dataset = dataset_of(
        purchase(), purchase(MINUTES_PER_DAY), activity(2 * MINUTES_PER_DAY, "search")
    )
    original_curate = curation.curate

    def fail_on_second_day(events, lake, days, warehouse):
        original_curate(events, lake, days, warehouse)
        if DAYS[1] in days:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(curation, "curate", fail_on_second_day)
        curation.backfill(dataset, lake, days_per_step=1)
    original_files = list_sales_files(lake.root, DAYS[0])

    report_df = curation.backfill(dataset, lake, days_per_step=1)
    assert collect_sorted_tuples(report_df, "date", "gross_revenue") == list(
        zip(DAYS, [20.0, 20.0, 0.0])
    )
    assert original_files and list_sales_files(lake.root, DAYS[0]) == original_files


def test_backfill_handles_sentinel_dates(dataset_of, lake, warehouse):
    dataset = dataset_of(
        *(purchase(timestamp=timestamp) for timestamp in shop.SENTINEL_TIMESTAMPS)
    )
    report_df = curation.backfill(dataset, lake, warehouse=warehouse)
    expected = [
        (dt.date.fromisoformat(timestamp[:10]), 20)
        for timestamp in shop.SENTINEL_TIMESTAMPS
    ]
    for df in (report_df, warehouse.read(model.DAILY_SALES)):
        assert collect_sorted_tuples(df, "date", "gross_revenue") == expected


def test_restatement_rebuilds_only_partitions_with_late_purchases(
    spark, tmp_path, lake
):
    landed_purchase = purchase(MINUTES_PER_DAY)
    late_records = shop.make_topic_records(
        [
            landed_purchase | {"order_total": 999.0},
            purchase(MINUTES_PER_DAY, order_total=5.0),
        ]
    )
    data_dir = shop.write_dataset(
        tmp_path / "data",
        purchase_topic=late_records,
        purchases=shop.landed([purchase(), landed_purchase]),
    )
    dataset = Dataset(spark, data_dir)
    curation.rebuild_summary(curation.SALES, dataset, lake)
    original_files = list_sales_files(lake.root, DAYS[0])
    for _ in range(2):
        assert curation.restate_sales(dataset, dataset.unlanded_purchases(), lake) == [
            DAYS[1]
        ]
        sales_df = curation.SALES.table(lake).read()
        assert collect_sorted_tuples(sales_df, "date", "gross_revenue") == [
            (DAYS[0], 20.0),
            (DAYS[1], 25.0),
        ]
    assert original_files and list_sales_files(lake.root, DAYS[0]) == original_files


def test_reload_clears_partitions_that_no_longer_have_sales(dataset_of, warehouse):
    incorrect_dataset = dataset_of(
        *(purchase(day * MINUTES_PER_DAY, order_total=1.0) for day in range(3))
    )
    loads.reload_daily_sales(warehouse, incorrect_dataset, Period())
    original_files = list_sales_files(warehouse.root, DAYS[0])
    corrected_dataset = dataset_of(purchase(), purchase(MINUTES_PER_DAY))
    for _ in range(2):
        loads.reload_daily_sales(warehouse, corrected_dataset, Period(DAYS[1]))
        sales_df = warehouse.read(model.DAILY_SALES)
        assert collect_sorted_tuples(sales_df, "date", "gross_revenue") == [
            (DAYS[0], 1),
            (DAYS[1], 20),
        ]
    assert (
        original_files and list_sales_files(warehouse.root, DAYS[0]) == original_files
    )
