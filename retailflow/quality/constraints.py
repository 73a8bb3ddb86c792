"""Count violations of the declared warehouse constraints without modifying or dropping rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import union_all
from retailflow.sources.dataset import EventTables
from retailflow.sources.tables import store
from retailflow.warehouse import facts, model
from retailflow.warehouse.model import TableModel

log = logging.getLogger(__name__)

_VIOLATION_KEY = ["table_name", "rule", "column_name"]


def violations(events: EventTables, daily_sales: DataFrame) -> DataFrame:
    """Return the `violating_rows` count per table, rule, column and day.

    Facts and dimensions are checked on their source events, because their loads filter out
    violating rows. The sales summary is checked as stored in the warehouse.
    """
    purchases = events.purchases()
    activity = events.activity()
    violation_dfs = [
        missing_values(purchases, model.FACT_ORDERS),
        missing_values(
            facts.non_null_lines(purchases), model.FACT_ORDER_ITEMS, model.DIM_PRODUCT
        ),
        missing_values(activity, model.FACT_USER_ACTIVITY, model.DIM_USER),
        summary_violations(daily_sales, model.DAILY_SALES),
    ]
    return union_all(violation_dfs)


def summary_violations(summary_df: DataFrame, table: TableModel) -> DataFrame:
    """Count a summary's NOT NULL and primary key violations. Null key values compare as equal."""
    duplicate_keys = (
        summary_df.groupBy(*table.primary_key).count().filter(F.col("count") > 1)
    )
    duplicate_counts = duplicate_keys.groupBy("date").agg(
        F.sum("count").alias("violating_rows")
    )
    labels = {"table_name": F.lit(table.name), "rule": F.lit("primary_key")}
    return union_all(
        [missing_values(summary_df, table), duplicate_counts.withColumns(labels)]
    )


def missing_values(df: DataFrame, *tables: TableModel) -> DataFrame:
    """Count null or oversized values per day in each NOT NULL column of the given tables."""
    null_counts = (
        F.struct(
            *map(F.lit, (table.name, "not_null", name)), F.count_if(F.isnull(name))
        )
        for table in tables
        for name in table.not_null
    )
    daily_counts = (
        model.null_oversized_strings(df)
        .groupBy("date")
        .agg(F.array(*null_counts).alias("counts"))
    )
    exploded = daily_counts.select(
        F.inline("counts").alias(*_VIOLATION_KEY, "violating_rows"), "date"
    )
    return exploded.filter(F.col("violating_rows") > 0).select(
        *_VIOLATION_KEY, "date", "violating_rows"
    )


def log_violation_totals(df: DataFrame) -> None:
    for *key, total in (
        df.groupBy(_VIOLATION_KEY)
        .sum("violating_rows")
        .orderBy(_VIOLATION_KEY)
        .collect()
    ):
        log.warning(
            "%d rows break a constraint: %s", total, " ".join(filter(None, key))
        )


def report(events: EventTables, daily_sales: DataFrame, path: str) -> DataFrame:
    """Write the violation counts to `path`, log their totals, and return the stored table."""
    violations_df = store(violations(events, daily_sales), path)
    log_violation_totals(violations_df)
    return violations_df
