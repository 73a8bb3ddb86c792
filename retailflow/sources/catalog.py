"""Register directories as external tables in the Spark catalog so SQL can query them by name."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from retailflow.sources import files
from retailflow.sources.scratch import scratch_folder


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping `$` to prevent Spark's `${...}` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}")


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Sequence[str],
    partition_by: Sequence[str],
) -> None:
    """Create an external Parquet table if it does not exist. Dropping it preserves its files."""
    partition_keys = ", ".join(map(quoted, partition_by))
    partition_clause = f"PARTITIONED BY ({partition_keys})" if partition_keys else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet "
        f"{partition_clause} LOCATION {sql_string_literal(files.qualify_path(spark, path))}"
    )


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database, yield its name and drop it on exit."""
    name = f"scratch_{uuid.uuid4().hex}"
    location = files.qualify_path(spark, scratch_folder(spark, "database"))
    spark.sql(f"CREATE DATABASE {name} LOCATION {sql_string_literal(location)}")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
