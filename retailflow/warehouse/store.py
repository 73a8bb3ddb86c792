"""Warehouse storage: typed Parquet tables under one root, exposed to SQL through the catalog."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.dedupe import LOG_ORDER, split_duplicate_candidates
from retailflow.operators.joins import union_labelled, anti_join_history
from retailflow.schemas import (
    PROCESSED_ACTIVITY,
    PROCESSED_PURCHASE,
    TEXT,
    build_schema,
)
from retailflow.sources import catalog, files
from retailflow.sources.tables import EVENT_CODEC, WriteDistribution, Table, by_hash_of
from retailflow.warehouse.colocation import ColocatedFacts
from retailflow.warehouse.model import (
    ALL_TABLES,
    FACT_USER_ACTIVITY,
    STAR_TABLES,
    SUMMARY_TABLES,
    TableModel,
    declaration,
)


class PrimaryKeyViolation(RuntimeError):
    """Raised when a primary key is null or duplicated."""


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under `root`, registered in the catalog only if `database` is set."""

    spark: SparkSession
    root: str
    database: str | None = None

    def table(self, model: TableModel) -> Table:
        partition_by = [model.day_column] if model.day_column else []
        if model.buckets:
            partition_by = [by_hash_of(*model.primary_key, model.buckets)]
        write_options = (
            {"spread": WriteDistribution.ONE_FILE}
            if model in SUMMARY_TABLES
            else {"codec": EVENT_CODEC}
        )
        return Table(
            self.spark,
            f"{self.root}/{model.name}",
            model.stored_schema,
            partition_by,
            model.sort_by,
            **write_options,
        )

    @property
    def colocated(self) -> ColocatedFacts:
        return ColocatedFacts(self.spark, f"{self.root}/colocated")

    def read(self, model: TableModel) -> DataFrame:
        return self.table(model).read().drop("origin")

    def reject(self, model: TableModel, rejected_df: DataFrame) -> DataFrame:
        """Overwrite a table's rejected rows with those from a full load, and read them back."""
        self.rejected(model).overwrite(rejected_df)
        return self.rejected(model).read()

    def add_rejected(self, model: TableModel, rejected_df: DataFrame) -> None:
        """Append the rejected records that are not already stored."""
        table = self.rejected(model)
        # Write a record's duplicates to one file so an interrupted write stores all or none.
        table.append(
            anti_join_history(rejected_df, table.read(), LOG_ORDER).repartition(
                *LOG_ORDER
            )
        )

    def rejected(self, model: TableModel) -> Table:
        """Return the table of rejected events for `model`, each with its `reason`."""
        event_schema = (
            PROCESSED_ACTIVITY if model is FACT_USER_ACTIVITY else PROCESSED_PURCHASE
        )
        return Table(
            self.spark,
            f"{self.root}/rejected/{model.name}",
            build_schema(event_schema, reason=TEXT),
        )

    def create(self, models: Iterable[TableModel] = ALL_TABLES) -> None:
        """Create the database and its tables in the catalog if they do not exist."""
        if self.database is None:
            return
        catalog.create_database(self.spark, self.database)
        for model in models:
            table = self.table(model)
            files.make_folder(self.spark, table.path)
            catalog.create_table(
                self.spark,
                catalog.qualified_name(self.database, model.name),
                table.path,
                [
                    declaration(field)
                    for field in table.stored_schema
                    if field.name != "origin"
                ],
                table.partition_columns,
            )

    def refresh(self, models: Iterable[TableModel]) -> None:
        """Recover partitions and refresh catalog metadata so SQL readers see the latest writes."""
        if self.database is None:
            return
        for model in models:
            name = catalog.qualified_name(self.database, model.name)
            if self.table(model).partition_by:
                self.spark.catalog.recoverPartitions(name)
            self.spark.catalog.refreshTable(name)

    def check_keys(self, models: Iterable[TableModel] = STAR_TABLES) -> None:
        """Raise `PrimaryKeyViolation` unless all primary keys are unique and non-null."""

        def read_primary_keys(model: TableModel) -> DataFrame:
            key_columns = (F.col(name).cast("string") for name in model.primary_key)
            return self.read(model).select(F.array(*key_columns).alias("key"))

        keys = union_labelled(
            "table_name", {model.name: read_primary_keys(model) for model in models}
        )
        duplicate_candidates, unique_keys = split_duplicate_candidates(keys, "key")
        has_null = F.exists("key", F.isnull)
        violations = (
            duplicate_candidates.union(unique_keys.filter(has_null))
            .groupBy("table_name", "key")
            .count()
            .filter(has_null | (F.col("count") > 1))
            .groupBy("table_name")
            .count()
            .collect()
        )
        if violations:
            raise PrimaryKeyViolation(
                f"Null or repeated primary keys, by table: {dict(violations)}"
            )
