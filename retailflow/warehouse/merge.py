"""Upsert rows into a table: insert new keys, conditionally update existing ones, never delete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import union_all
from retailflow.sources.tables import Table, empty_frame

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def plan_merge(
    table: Table, source_df: DataFrame, key: str, update_condition: Column
) -> DataFrame:
    """Add the matching target row (`stored`) and an `action` to the source rows, one per key."""
    table.recover()
    target_df = table.read().select(key, F.struct(*table.schema.names).alias("stored"))
    action = (
        F.when(F.isnull("stored"), INSERTED)
        .when(update_condition, UPDATED)
        .otherwise(UNCHANGED)
    )
    return source_df.join(target_df, key, "left").withColumn("action", action)


def apply_merge(table: Table, plan: DataFrame, key: str) -> None:
    """Apply a merge plan's inserts and updates, rewriting only the affected partitions."""
    replaced_df = plan.filter(F.col("action") == UPDATED).select("stored.*")
    table.upsert(plan.filter(F.col("action") != UNCHANGED), [key], replaces=replaced_df)


def seed(table: Table, df: DataFrame, key: str) -> None:
    """Insert rows whose keys are not yet in the table, filling missing columns with null."""
    table.recover()
    aligned_df = union_all([empty_frame(table.spark, table.schema), df])
    table.upsert(aligned_df.join(table.read(), key, "left_anti"), [key])


def with_merge_actions(
    df: DataFrame, plan: DataFrame, key: str, default: str = UNCHANGED
) -> DataFrame:
    """Add each merged row's `action`, using `default` for keys absent from the source."""
    return df.join(plan.select(key, "action"), key, "left").fillna({"action": default})


def any_column_changed(columns: Sequence[str]) -> Column:
    """Build a null-safe update condition that is true if any of these columns changed."""
    return F.struct(*columns) != _stored(columns)


def is_newer(columns: Sequence[str]) -> Column:
    """Build an update condition: the source row sorts after the target row, with nulls first."""
    return F.struct(*columns) > _stored(columns)


def _stored(columns: Sequence[str]) -> Column:
    return F.struct(*(f"stored.{name}" for name in columns))
