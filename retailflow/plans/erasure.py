"""Erase users from the lake's event tables and from the star schema.

Rows are physically deleted from the data files, including rejected events and colocated facts.
Summaries contain no user IDs and are left unchanged. Topics and other lake layers are not covered.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import (
    key_hashes,
    salted_join,
    split_by_bloom_filter,
    union_all,
)
from retailflow.schemas import EVENT_SCHEMAS
from retailflow.session import run_concurrently
from retailflow.sources.lake import PROCESSED_LAYOUTS, Lake
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Table
from retailflow.warehouse import model
from retailflow.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_STAR_TABLES = [table for table in model.STAR_TABLES if "user_id" in table.schema.names]


def user_tables(lake: Lake, warehouse: Warehouse) -> dict[str, Table]:
    """Return the event, dimension and fact tables that contain user IDs."""
    return {
        **{f"raw/{topic}": lake.raw(topic) for topic in EVENT_SCHEMAS},
        **{f"processed/{name}": lake.processed(name) for name in PROCESSED_LAYOUTS},
        **{table.name: warehouse.table(table) for table in _STAR_TABLES},
    }


def erase_users(lake: Lake, warehouse: Warehouse, requests_df: DataFrame) -> None:
    """Delete all rows for each `user_id` in `requests_df`, rewriting only the affected partitions.

    Pause jobs that write to these tables while this runs. If interrupted, rerun it to finish.
    """
    users = materialize(
        requests_df.select("user_id").dropna().distinct(), "erased-users"
    )
    auxiliary_tables = [
        *map(warehouse.rejected, _STAR_TABLES),
        *warehouse.colocated.tables().values(),
    ]
    tables = [*user_tables(lake, warehouse).values(), *auxiliary_tables]
    run_concurrently(
        lake.spark, *(partial(_erase_from, table, users) for table in tables)
    )
    lake.refresh()
    warehouse.refresh(_STAR_TABLES)


def _erase_from(table: Table, users: DataFrame) -> None:
    user_hashes = key_hashes(users.select(F.col("user_id").cast("string")), "user_id")

    def exclude_users(df: DataFrame) -> DataFrame:
        indexed_df = df.withColumn("row", F.col("_metadata.row_index"))
        candidates_df, unmatched_df = split_by_bloom_filter(
            indexed_df, "user_id", user_hashes
        )
        false_positives_df = salted_join(
            candidates_df, users, "user_id", ["row"], "anti"
        )
        return union_all([unmatched_df, table.arranged(false_positives_df)])

    table.recover()
    candidates_df, _ = split_by_bloom_filter(
        table.read_stored(), "user_id", user_hashes
    )
    # Deduplicate to one row per user and partition so a shared account cannot skew the join.
    user_partitions_df = candidates_df.select(
        "user_id", *table.partition_columns[:1]
    ).distinct()
    matched_df = user_partitions_df.join(users, "user_id").drop("user_id")
    if not table.partition_by:
        if not matched_df.isEmpty():
            table.rewrite_as_given(exclude_users(table.read()), [])
    elif affected_partitions := table.partitions_of(matched_df):
        table.rewrite_as_given(
            exclude_users(table.read_partitions(affected_partitions)),
            affected_partitions,
        )
        log.info(
            "%s: erased users from %d partitions", table.path, len(affected_partitions)
        )
