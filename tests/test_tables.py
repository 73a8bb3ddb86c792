import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retailflow.schemas import DATE, INT, TEXT, build_schema
from retailflow.sources import files
from retailflow.sources.live_table import LiveTable
from retailflow.sources.tables import MIN_FILE_ROWS, Table, by_hash_of
from tests.support.compare import collect_sorted_tuples
from tests.support.shop import create_df

SCHEMA = build_schema(key=TEXT, date=DATE, value=INT)
FIRST, SECOND, THIRD = (dt.date(2025, 1, day) for day in (1, 2, 3))
INITIAL_ROWS = [(None, FIRST, 0), ("a", FIRST, 1), ("b", SECOND, 2), ("c", None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, f"{tmp_path}/table", SCHEMA, ["date"])
    assert collect_sorted_tuples(table.read()) == []
    table.append(rows(*INITIAL_ROWS))
    return table


def list_partition_files(table: Table, day: dt.date) -> set[Path]:
    return set(Path(table.path, f"date={day}").glob("*.parquet"))


def test_replace_clears_only_specified_partitions(table, rows):
    original_files = list_partition_files(table, FIRST)
    table.replace(rows(("d", THIRD, 4)), [SECOND, THIRD, None])
    assert collect_sorted_tuples(table.read()) == [*INITIAL_ROWS[:2], ("d", THIRD, 4)]
    assert list_partition_files(table, FIRST) == original_files


def test_overwrite_removes_all_existing_partitions(table, rows):
    table.overwrite(rows(("d", SECOND, 4)))
    assert collect_sorted_tuples(table.read()) == [("d", SECOND, 4)]


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(table, rows):
    original_files = list_partition_files(table, SECOND)
    for _ in range(2):
        table.upsert(rows((None, FIRST, 9), ("d", None, 4)), ["key"])
        assert collect_sorted_tuples(table.read()) == [
            (None, FIRST, 9),
            *INITIAL_ROWS[1:],
            ("d", None, 4),
        ]
    assert list_partition_files(table, SECOND) == original_files
    assert not list(Path(table.path).parent.glob("_staging/table/*"))


def test_upsert_moves_a_row_between_partitions(table, rows):
    table.upsert(rows(("b", THIRD, 5)), ["key"], replaces=rows(("b", SECOND, 2)))
    assert collect_sorted_tuples(table.read().filter("key = 'b'")) == [("b", THIRD, 5)]


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = table.read().withColumn("value", F.raise_error("stopped").cast("int"))
    with pytest.raises(PySparkException, match="stopped"):
        table.rewrite(failing_df, [FIRST])
    with pytest.raises(PySparkException, match="stopped"):
        table.overwrite(failing_df)
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_next_write_recovers_interrupted_partition_swap_once(table, rows, monkeypatch):
    def delete_partition_and_fail(self, *_):
        for file in list_partition_files(self, FIRST):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_replace", delete_partition_and_fail)
        table.upsert(rows(("a", FIRST, 7)), ["key"])
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS[2:]

    table.upsert(rows(("z", FIRST, 8)), ["key"])
    table.recover()
    assert collect_sorted_tuples(table.read()) == [
        INITIAL_ROWS[0],
        ("a", FIRST, 7),
        *INITIAL_ROWS[2:],
        ("z", FIRST, 8),
    ]


@pytest.mark.parametrize("stops_in", ["overwrite", "move"])
def test_recover_completes_staged_file_swap_from_any_failure_point(
    table, rows, monkeypatch, stops_in
):
    appended_rows = [(key, FIRST, 5) for key in "wxyz"]
    original_move_in = Table._move_in
    for row in appended_rows:
        table.append(rows(row))

    def delete_partition_and_fail(self, *_):
        for file in list_partition_files(self, FIRST):
            file.unlink()
        raise InterruptedError

    def move_one_file_and_fail(self, staged, paths):
        assert len(paths) > 1
        original_move_in(self, staged, [min(paths)])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if stops_in == "overwrite":
            patch.setattr(Table, "_replace", delete_partition_and_fail)
        else:
            patch.setattr(Table, "_move_in", move_one_file_and_fail)
        filtered_df = table.read_partitions([FIRST, SECOND]).filter(
            "value NOT IN (1, 2)"
        )
        table.rewrite_as_given(
            filtered_df.repartitionByRange(5, "key"), [FIRST, SECOND]
        )
    for _ in range(2):
        table.recover()
        assert collect_sorted_tuples(table.read()) == [
            INITIAL_ROWS[0],
            INITIAL_ROWS[3],
            *appended_rows,
        ]


@pytest.mark.parametrize(
    ("task_rows", "file_count"), [(MIN_FILE_ROWS, 4), (MIN_FILE_ROWS - 1, 1)]
)
def test_bulk_write_shuffles_only_to_avoid_small_files(
    spark, table, task_rows, file_count
):
    range_df = spark.range(4 * task_rows, numPartitions=4)
    bulk_df = range_df.withColumns(
        {"key": F.lit("k"), "date": F.lit(THIRD), "value": F.lit(0)}
    )
    table.suited_to(bulk_df).append(bulk_df)
    assert len(list_partition_files(table, THIRD)) == file_count
    assert table.read_partitions([THIRD]).count() == 4 * task_rows


def test_replacing_date_partition_clears_stale_subpartitions(spark, tmp_path, rows):
    table = Table(spark, f"{tmp_path}/table", SCHEMA, ["date", "key"])
    table.append(rows(*INITIAL_ROWS))
    table.replace(rows(("a", FIRST, 5)), [FIRST])
    assert collect_sorted_tuples(table.read()) == [("a", FIRST, 5), *INITIAL_ROWS[2:]]
    assert (
        collect_sorted_tuples(table.read_partitions([SECOND, THIRD, None]))
        == INITIAL_ROWS[2:]
    )


def test_append_once_is_idempotent_after_partial_failures(table, rows, monkeypatch):
    batch = [("x", FIRST, 7), ("y", THIRD, 8)]
    original_move = files.move

    def move_or_fail(spark, source: str, target: str) -> None:
        if str(THIRD) in target:
            raise InterruptedError
        original_move(spark, source, target)

    with pytest.raises(PySparkException, match="stopped"):
        table.append_once(
            rows(*batch).withColumn("value", F.raise_error("stopped").cast("int")), 0
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_fail)
        table.append_once(rows(*batch), 0)
    for _ in range(2):
        table.append_once(rows(*batch), 0)
        assert collect_sorted_tuples(table.read()) == INITIAL_ROWS + batch


def test_live_table_reads_are_consistent_across_replays_and_compactions(table, rows):
    live_table = LiveTable(
        table, f"{table.path}-changes", ["key", "date"], fold_every=2
    )
    base_files = list_partition_files(table, FIRST)
    batches = [
        ([("a", FIRST, 5)], [("b", SECOND, 2)]),
        ([("a", FIRST, 6), ("d", THIRD, 4)], [("a", FIRST, 5)]),
        ([], [("d", THIRD, 4)]),
        ([], []),
        ([], []),
    ]
    expected = set(INITIAL_ROWS)
    for batch_id, (upserts, deletes) in enumerate(batches):
        expected_before = {row for row in expected if row[1] == FIRST}
        affected_keys = {key for key, *_ in upserts + deletes}
        expected = {row for row in expected if row[0] not in affected_keys} | set(
            upserts
        )
        for _ in range(2):
            live_table.write(batch_id, rows(*upserts), rows(*deletes))
            assert sorted(collect_sorted_tuples(live_table.read()), key=str) == sorted(
                expected, key=str
            )
        assert (
            set(collect_sorted_tuples(live_table.read_before(batch_id, [FIRST])))
            == expected_before
        )
        assert (list_partition_files(table, FIRST) == base_files) == (batch_id < 2)
    assert set(collect_sorted_tuples(table.read())) == expected


def test_derived_partitions_are_hidden_from_readers(spark, tmp_path, rows):
    table = Table(spark, f"{tmp_path}/table", SCHEMA, [by_hash_of("key", 2)])
    table.overwrite(rows(*INITIAL_ROWS))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    assert list(tmp_path.glob("table/bucket=*"))
