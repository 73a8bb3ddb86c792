"""Compact the small files written by streaming jobs into fewer, larger files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.clock import parse_timestamp
from retailflow.operators.joins import union_all
from retailflow.period import Period
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_counts(table: Table) -> DataFrame:
    """Count non-empty `files` and their total `bytes` per partition, reading no data columns."""
    return (
        _with_file_metadata(table.read_stored(), table.exists())
        .filter(F.col("_row") == 0)
        .groupBy(*table.partition_columns)
        .agg(F.count("*").alias("files"), F.sum("_file_bytes").alias("bytes"))
    )


def compact(
    table: Table, period: Period | None = None, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table in place into files of about `file_bytes`, optionally limited to `period`.

    Days that do not exceed their target file count are skipped. Pause the table's writer while
    this runs. An interruption loses no data, and the next run completes the work. Returns the
    `file_counts` from before compaction.
    """
    table.recover()
    counts_before = materialize(file_counts(table), "file-counts")
    target_files = F.ceil(F.col("bytes") / file_bytes)
    fragmented = counts_before.filter(
        (F.col("files") > target_files) & (period.contains() if period else True)
    )
    if not (days := table.partitions_of(fragmented)):
        return counts_before

    # Each task writes one file, so assign each table partition a contiguous range of task IDs.
    # The global window is small: it holds one row per partition directory.
    partition = F.struct(*table.partition_columns)
    plan = (
        counts_before.filter(table.falls_in(days))
        .select(partition.alias("_partition"), target_files.alias("_tasks"))
        .withColumn(
            "_last_task", F.sum("_tasks").over(Window.orderBy("_partition")) - 1
        )
    )
    plan = materialize(plan, "compaction-plan")
    (task_count,) = plan.agg(F.sum("_tasks")).first()

    def repartition_by_plan(staged: DataFrame) -> DataFrame:
        # Round-robin by row index in the staged file is balanced and deterministic across retries.
        row_offset = F.col("_file_bytes") + F.col("_row")
        task_id = (F.col("_last_task") - row_offset % F.col("_tasks")).cast("int")
        joined = _with_file_metadata(staged).join(
            plan, partition == F.col("_partition")
        )
        return joined.repartitionById(task_count, task_id).select(staged.columns)

    table.rewrite(table.read_partitions(days), days, repartition_by_plan)
    return counts_before


def compaction_report(table: Table, counts_before: DataFrame) -> DataFrame:
    """Report a landed table's daily event stats and file counts before and after compaction."""
    event_ts = parse_timestamp("timestamp").alias("event_ts")
    inputs = [
        table.read().select("date", "event_id", event_ts, F.lit(True).alias("is_row")),
        counts_before.select("date", F.col("files").alias("files_before")),
        file_counts(table).select("date", F.col("files").alias("files_after")),
    ]
    return (
        union_all(inputs)
        .groupBy("date")
        .agg(
            F.count("is_row").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.sum("files_before").cast("int").alias("files_before"),
            F.sum("files_after").cast("int").alias("files_after"),
        )
    )


def _with_file_metadata(df: DataFrame, has_files: bool = True) -> DataFrame:
    metadata_fields = {
        "_file_bytes": "_metadata.file_size",
        "_row": "_metadata.row_index",
    }
    return df.withColumns(
        {
            name: F.col(field) if has_files else F.lit(0)
            for name, field in metadata_fields.items()
        }
    )
