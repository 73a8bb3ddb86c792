"""Load one day of summaries into an external SQL warehouse over JDBC.

Spark tasks commit independently, and a retried task may write duplicates, so rows are written to a
staging table first. A single transaction then replaces the day in all tables, so readers never see
a partial load.
"""

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.joins import union_labelled
from retailflow.session import run_concurrently
from retailflow.warehouse.model import TableModel, declaration


class SqlTarget(Protocol):
    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table."""

    def execute(self, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction."""


@dataclass(frozen=True)
class JdbcTarget:
    """A database whose JDBC driver is in Spark's `jars`. `properties` may hold user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, table, "append", dict(self.properties))

    def execute(self, statements: Sequence[str]) -> None:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


@dataclass(frozen=True)
class DayLoad:
    """One day of stored `rows` for a summary table, and the SQL statements that load them."""

    model: TableModel
    rows: DataFrame
    day: dt.date
    schema: str
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @property
    def table(self) -> str:
        return f"{self.schema}.{self.model.name}"

    @property
    def staging_table(self) -> str:
        return f"{self.table}_{self.attempt}"

    def preparation(self) -> list[str]:
        columns = ", ".join(map(declaration, self.model.schema))
        return [
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns})",
            f"CREATE TABLE {self.staging_table} ({columns}, staged_row bigint)",
        ]

    def staged(self) -> DataFrame:
        """Add a unique row ID to distinguish retry duplicates from identical source rows."""
        return self.model.fit(self.rows).withColumn(
            "staged_row", F.monotonically_increasing_id()
        )

    def replacement(self) -> list[str]:
        columns = ", ".join(self.model.schema.names)
        return [
            f"DELETE FROM {self.table} WHERE {self.model.day_column} = DATE '{self.day}'",
            f"INSERT INTO {self.table} ({columns}) SELECT {columns} "
            f"FROM (SELECT DISTINCT * FROM {self.staging_table}) AS staged",
        ]

    def cleanup(self) -> str:
        return f"DROP TABLE {self.staging_table}"


def load_day(loads: Sequence[DayLoad], target: SqlTarget | None) -> DataFrame:
    """Run the loads and return each table's `staged_rows` and `statements`.

    Without a target, this is a dry run. A load with no rows deletes that day's existing rows.
    """
    if target:
        target.execute(
            [statement for load in loads for statement in load.preparation()]
        )
        try:
            staging_writes = [
                partial(target.append, load.staging_table, load.staged())
                for load in loads
            ]
            run_concurrently(loads[0].rows.sparkSession, *staging_writes)
            target.execute(
                [statement for load in loads for statement in load.replacement()]
            )
        finally:
            target.execute([load.cleanup() for load in loads])

    def summarize_load(load: DayLoad) -> DataFrame:
        statements = [*load.preparation(), *load.replacement(), load.cleanup()]
        return load.rows.agg(
            F.lit(load.day.isoformat()).cast("date").alias("date"),
            F.count("*").alias("staged_rows"),
            F.lit(";\n".join(statements)).alias("statements"),
            F.lit(target is not None).alias("executed"),
        )

    return union_labelled(
        "table_name", {load.table: summarize_load(load) for load in loads}
    )
