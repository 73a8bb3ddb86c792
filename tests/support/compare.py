"""Collect Spark and DuckDB results as plain Python rows and compare them."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return _to_python_rows(df.toArrow())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def query_arrow_table(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[dict]:
    return _to_python_rows(query_arrow_table(data_dir, sql))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    expected = query_arrow_table(data_dir, sql)
    assert sorted(df.columns) == sorted(expected.column_names)
    assert_same_rows(
        collect_rows(df),
        _to_python_rows(expected.select(df.columns)),
        ordered,
        data_dir,
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False, label: str = ""
) -> None:
    """Assert that the rows are equal, allowing a small floating-point tolerance."""
    if not ordered:
        actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for got, wanted in zip(actual, expected):
        if not _is_close(got, wanted):
            mismatched_columns = [
                name for name in got if not _is_close(got[name], wanted[name])
            ]
            raise AssertionError(
                f"{label}: {mismatched_columns} differ\n   got {got}\nwanted {wanted}"
            )
    assert len(actual) == len(
        expected
    ), f"{label}: {len(actual)} rows, not {len(expected)}"


def _to_python_rows(table: pa.Table) -> list[dict]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, dt.datetime) and value.tzinfo
        return value.astimezone(dt.UTC).replace(tzinfo=None) if is_tz_aware else value

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[k], wanted[k]) for k in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (1, value)
