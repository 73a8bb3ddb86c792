"""Tests for crawling, compaction, user erasure, reprocessing and loading export files."""

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailflow.operators import enrich
from retailflow.period import Period
from retailflow.plans import compaction, crawler, erasure, exports, reprocessing
from retailflow.schemas import DATE, TEXT, build_schema
from retailflow.sources import files as folders
from retailflow.sources.catalog import scratch_database
from retailflow.sources.lake import Lake, with_partition_safe_category
from retailflow.sources.tables import WriteDistribution, Table
from retailflow.streaming import queries as streaming
from retailflow.warehouse import loads
from retailflow.warehouse.store import Warehouse
from tests.support import shop, traffic
from tests.support.compare import collect_rows, collect_sorted_tuples

FIRST, SECOND, THIRD = (dt.date(2025, 1, day) for day in (1, 2, 3))


@pytest.fixture
def database(spark):
    with scratch_database(spark) as name:
        yield name


def append_partitions(
    spark, path: Path, rows: list[tuple], schema: str, *partition_columns: str
) -> None:
    shop.create_df(spark, rows, schema).write.mode("append").partitionBy(
        *partition_columns
    ).parquet(str(path))


def test_incremental_crawl_adds_new_partitions_without_reading_existing_ones(
    spark, tmp_path, database
):
    path = tmp_path / "items"
    schema = "id int, date date, category string"
    categories = [
        None,
        "007",
        "7",
        "Toys/Games",
        "it's ${x} \\ 100%",
        "thé [a]*",
        "x ",
        "X",
    ]
    initial_rows = [(1, FIRST, category) for category in categories]
    new_rows = [
        (2, day, category) for category in categories for day in (SECOND, None)
    ] + [(3, FIRST, "late")]
    append_partitions(spark, path, initial_rows, schema, "date", "category")
    (first_crawl,) = crawler.crawl_layer(spark, database, str(tmp_path))
    assert len(first_crawl.new_partitions) == len(initial_rows)

    append_partitions(spark, path, new_rows, schema, "date", "category")
    assert spark.table(f"{database}.items").count() == len(initial_rows)
    append_partitions(
        spark,
        path,
        [(4, FIRST, "7", "")],
        f"{schema}, unseen string",
        "date",
        "category",
    )
    second_crawl = crawler.crawl_table(spark, database, str(path))
    assert (len(second_crawl.new_partitions), second_crawl.columns.names) == (
        len(new_rows),
        ["id"],
    )

    assert crawler.crawl_table(spark, database, str(path)).new_partitions == []
    expected_df = shop.create_df(
        spark, [*initial_rows, *new_rows, (4, FIRST, "7")], schema
    )
    assert collect_sorted_tuples(
        spark.sql(f"SELECT * FROM {database}.items")
    ) == collect_sorted_tuples(expected_df)


def test_incremental_crawl_does_not_list_unchanged_partitions(
    spark, tmp_path, database, monkeypatch
):
    def add_partition(day: dt.date, category: str) -> None:
        schema = "id int, date date, category string"
        append_partitions(
            spark, tmp_path / "items", [(1, day, category)], schema, "date", "category"
        )

    def record_listing(spark, folder: str, pattern: str) -> list[str]:
        listed_dirs.append(Path(folder).name)
        return original_matching(spark, folder, pattern)

    listed_dirs = []
    original_matching = folders.matching
    for day in (FIRST, None):
        add_partition(day, "old")
    crawler.crawl_layer(spark, database, str(tmp_path))
    for day in (SECOND, THIRD, None):
        add_partition(day, "new")
    monkeypatch.setattr(folders, "matching", record_listing)
    (crawl,) = crawler.crawl_layer(
        spark, database, str(tmp_path), only=[FIRST, SECOND, None]
    )
    assert listed_dirs == [f"date={SECOND}", f"date={folders.NULL_PARTITION}"]
    assert len(crawl.new_partitions) == 2
    crawler.crawl_layer(spark, database, str(tmp_path))
    assert (
        listed_dirs[2:] == [f"date={THIRD}"]
        and spark.table(f"{database}.items").count() == 5
    )


def test_category_too_long_for_partition_path_is_preserved(
    spark, tmp_path, database, dataset_of
):
    categories = [None, "", "Tea", "sha256-0", "茶" * 100, "茶" * 101]
    items_df = dataset_of(
        shop.purchase(items=[shop.line(category=c) for c in categories])
    ).order_items()
    Lake(spark, str(tmp_path)).processed("order_items").append(
        with_partition_safe_category(items_df)
    )
    crawls = crawler.crawl_layer(spark, database, f"{tmp_path}/processed")
    summary_df = crawler.summarize_partitions(
        spark, database, [crawls], build_schema(date=DATE, category=TEXT)
    )
    assert collect_sorted_tuples(summary_df, "category", "row_count") == [
        (None, 2),
        *((c, 1) for c in categories[2:]),
    ]
    assert collect_sorted_tuples(
        spark.table(f"{database}.order_items_restored"), "category"
    ) == [*zip(categories)]


def test_schema_evolution_adds_deprecates_and_restores_columns(
    spark, tmp_path, database
):
    def append_and_crawl(day: dt.date, column_ddl: str, value) -> list[str]:
        append_partitions(
            spark,
            tmp_path / "orders",
            [(value, day)],
            f"{column_ddl}, date date",
            "date",
        )
        crawler.crawl_layer(spark, database, str(tmp_path))
        return crawler.deprecated_columns(spark, database, "orders")

    assert append_and_crawl(FIRST, "depot string", "north") == []
    assert append_and_crawl(SECOND, "gift boolean", True) == ["depot"]
    assert append_and_crawl(THIRD, "depot string", "south") == ["gift"]
    with pytest.raises(ValueError, match="type of depot"):
        append_and_crawl(None, "depot int", 7)
    assert collect_sorted_tuples(
        spark.table(f"{database}.orders"), "date", "depot", "gift"
    ) == [
        (FIRST, "north", None),
        (SECOND, None, True),
        (THIRD, "south", None),
    ]


def test_compaction_preserves_rows_and_splits_only_large_partitions(
    spark, tmp_path, monkeypatch
):
    date_expr = F.when(F.col("id") < 20, FIRST).when(F.col("id") >= 40, SECOND)
    text_expr = F.sha2(F.expr("string(id % 3000)"), 512)
    input_df = spark.range(4_000).select(
        text_expr.alias("text"), date_expr.alias("date")
    )
    table = Table(
        spark,
        f"{tmp_path}/source",
        input_df.schema,
        ["date"],
        spread=WriteDistribution.AS_GIVEN,
    )
    table.append(input_df.repartition(20))

    def get_file_counts() -> dict:
        return dict(
            collect_sorted_tuples(compaction.file_counts(table), "date", "files")
        )

    initial_counts = get_file_counts()
    compaction.compact(table, Period.single(FIRST))
    assert initial_counts[FIRST] > 1 and get_file_counts() == initial_counts | {
        FIRST: 1
    }
    compacted_files = set(tmp_path.glob(f"source/date={FIRST}/*.parquet"))

    def delete_partition_files_and_fail(*_):
        for file in tmp_path.glob(f"source/date={SECOND}/*.parquet"):
            file.unlink()
        raise InterruptedError

    compaction.compact(table, file_bytes=200_000)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(input_df)
    assert get_file_counts() == {None: 1, FIRST: 1, SECOND: 3}
    assert (
        max(file.stat().st_size for file in tmp_path.glob("source/*/*.parquet"))
        < 200_000
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_replace", delete_partition_files_and_fail)
        compaction.compact(table)
    compaction.compact(table)
    assert (
        collect_sorted_tuples(table.read()) == collect_sorted_tuples(input_df)
        and get_file_counts()[SECOND] == 1
    )
    assert set(tmp_path.glob(f"source/date={FIRST}/*.parquet")) == compacted_files


def test_load_exports_parses_events_and_reports_truncated_or_empty_files(
    spark, tmp_path
):
    activity_event = shop.activity(search_query="thé")
    purchase_event = shop.purchase()
    events_json = json.dumps(
        [activity_event, purchase_event], indent=2, ensure_ascii=False
    ).replace("\n", "\r\n")
    # The truncated and empty files are synthetic test data.
    contents = {
        "a b%.json": events_json,
        "cut.json": events_json[:-9],
        "em+p ty.json": "",
        "no.json": "[]",
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    files_df = exports.read_export_folder(spark, f"{tmp_path}/in")
    loaded = exports.load_exports(files_df, str(tmp_path))
    assert collect_rows(loaded.activity) == [
        {"file_name": "a b%.json", "event_index": 0} | activity_event
    ]
    assert collect_rows(loaded.purchases) == [
        {"file_name": "a b%.json", "event_index": 1} | purchase_event
    ]
    assert collect_sorted_tuples(loaded.broken) == [
        ("cut.json", events_json[:-9]),
        ("em+p ty.json", ""),
    ]


def test_incremental_export_load_replaces_rows_by_file_name(spark, tmp_path):
    def load_files(**contents: str) -> tuple[list, list]:
        files_df = shop.create_df(
            spark, contents.items(), "file_name string, file_text string"
        )
        loaded = exports.load_exports(files_df, str(tmp_path))
        return collect_sorted_tuples(
            loaded.activity, "file_name", "event_id"
        ), collect_sorted_tuples(loaded.broken)

    first_json, second_json, third_json = (
        json.dumps(shop.activity(event_id=event_id)) for event_id in "123"
    )
    assert load_files(a=first_json, b="cut off") == ([("a", "1")], [("b", "cut off")])
    for _ in range(2):
        assert load_files(c=second_json) == (
            [("a", "1"), ("c", "2")],
            [("b", "cut off")],
        )
    assert load_files(a="[]", b=third_json) == ([("b", "3"), ("c", "2")], [])


@pytest.fixture
def ingest(spark, tmp_path):
    """Provide a function that streams new events into the same lake and returns that lake."""
    data_dir = shop.write_dataset(tmp_path / "data")

    def ingest_events(activity_events: list[dict], purchase_events: list[dict]) -> Lake:
        topics = {
            "activity_topic": shop.make_topic_records(activity_events),
            "purchase_topic": shop.make_topic_records(purchase_events),
        }
        streaming.stream_lake_ingest(
            spark, shop.append_to_dataset(data_dir, **topics), str(tmp_path)
        )
        return Lake(spark, f"{tmp_path}/lake")

    return ingest_events


def test_erasure_physically_deletes_user_rows_without_breaking_ingestion(
    spark, tmp_path, ingest
):
    minute_user_pairs = [
        (0, "ann"),
        (0, "bob"),
        (0, None),
        (90, "bob"),
        (-24 * 60, "ann"),
    ]
    events = [
        [make_event(t, user_id=u) for t, u in minute_user_pairs]
        for make_event in (shop.activity, shop.purchase)
    ]
    lake = ingest(*events)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    loads.load_star(warehouse, lake)
    tables = erasure.user_tables(lake, warehouse).values()
    expected = [
        collect_sorted_tuples(table.read().filter("user_id IS DISTINCT FROM 'bob'"))
        for table in tables
    ]
    unaffected_files = set(tmp_path.rglob("*=2025*19/**/*.parquet"))
    for _ in range(2):
        requests_df = shop.create_df(
            spark, zip(["bob", "bob", None, "stranger"]), "user_id string"
        )
        erasure.erase_users(lake, warehouse, requests_df)
        assert [collect_sorted_tuples(table.read()) for table in tables] == expected
    assert (
        len(unaffected_files) > 8
        and set(tmp_path.rglob("*=2025*19/**/*.parquet")) == unaffected_files
    )
    parquet_files = [
        file for table in tables for file in Path(table.path).rglob("*.parquet")
    ]
    assert not any(
        "bob" in pq.ParquetFile(file).read()["user_id"].to_pylist()
        for file in parquet_files
    )
    assert ingest([], [shop.purchase()]).purchases().count() == 4


def test_erasure_shuffle_and_output_bytes_stay_close_to_table_size(spark, tmp_path):
    spark = traffic.session_without_broadcast_joins(spark)
    lake = Lake(spark, f"{tmp_path}/lake")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    table = lake.processed("user_activity")
    traffic.generate_large_activity_df(spark, 0, 20_000).write.partitionBy(
        "date"
    ).parquet(table.path)
    requests_df = shop.create_df(spark, [("u7",)], "user_id string")
    bytes_written = traffic.measure_shuffle_and_output_bytes(
        spark, lambda: erasure.erase_users(lake, warehouse, requests_df)
    )
    remaining_counts = dict(
        collect_sorted_tuples(table.read().groupBy("user_id").count())
    )
    assert remaining_counts == {f"u{i}": 200 for i in range(100) if i != 7}
    assert 1 < bytes_written / traffic.get_parquet_size_bytes(table.path) < 1.6


def test_reprocessing_rebuilds_only_target_dates_without_breaking_ingestion(
    ingest, monkeypatch
):
    original_order_lines = enrich.order_lines
    with monkeypatch.context() as patch:
        patch.setattr(
            enrich,
            "order_lines",
            lambda df: original_order_lines(df).replace("Kitchen", "wrong"),
        )
        lake = ingest([], [shop.purchase(), shop.purchase(-24 * 60)])
    for _ in range(2):
        reprocessing.reprocess(lake, Period.single(shop.NOON.date()))
    items_df = ingest([], [shop.purchase()]).order_items()
    assert collect_sorted_tuples(items_df, "day", "category") == [
        (19, "wrong"),
        (20, "Kitchen"),
        (20, "Kitchen"),
    ]


def test_reprocessing_raises_without_raw_tables(spark, tmp_path, dataset_of):
    lake = Lake(spark, str(tmp_path))
    lake.processed("purchases").append(dataset_of(shop.purchase()).purchases())
    with pytest.raises(ValueError, match="no raw tables"):
        reprocessing.reprocess(lake, Period())
