"""Partitioned Parquet tables, with writes that are safe to retry after a failure.

Plain Parquet has no transactions, so updates use Spark's dynamic partition overwrite, which keeps
the old files in place until all new ones are written. Only one job may write a table at a time.
"""

import json
import logging
import posixpath
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from retailflow.functions.clock import HOUR, time_bucket, utc_date
from retailflow.schemas import BIGINT, DATE, INT, build_schema
from retailflow.session import run_concurrently, tune_session
from retailflow.sources import files
from retailflow.sources.catalog import quoted
from retailflow.sources.scratch import ManagedFolder, cached

log = logging.getLogger(__name__)

# Events consist largely of random string IDs, which snappy cannot compress.
EVENT_CODEC = "zstd"
# With fewer rows, much of a file is footer and dictionary overhead.
MIN_FILE_ROWS = 500


class WriteDistribution(Enum):
    """How a write distributes rows across tasks, and therefore across files.

    `BY_SIZE` relies on adaptive query execution, which Spark disables in stateful streams.
    """

    BY_SIZE = "large partitions are split and small ones share a task"
    ONE_FILE = (
        "each partition is one file; for aggregates, which do not grow with the events"
    )
    AS_GIVEN = "the caller has arranged the rows"


@dataclass(frozen=True)
class DerivedPartition:
    """A partition column that is computed on write and hidden from readers."""

    name: str
    data_type: DataType
    value: Column


def by_day_of(ts_col: str) -> DerivedPartition:
    return DerivedPartition("date", DATE, utc_date(ts_col))


def by_hour_of(ts_col: str) -> DerivedPartition:
    return DerivedPartition("epoch_hour", BIGINT, time_bucket(ts_col, HOUR))


def by_hash_of(key: str, num_buckets: int) -> DerivedPartition:
    return DerivedPartition(
        "bucket", INT, F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Like `isin`, but a None among the values matches nulls."""
    non_null_match = column.isin([value for value in values if value is not None])
    return non_null_match | column.isNull() if None in values else non_null_match


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with a fixed schema.

    `sort_by` orders the rows of each file, so that filters can skip row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str | DerivedPartition] = ()
    sort_by: Sequence[str] = ()
    spread: WriteDistribution = WriteDistribution.BY_SIZE
    codec: str = "snappy"

    def __post_init__(self) -> None:
        tune_session(self.spark)

    @property
    def partition_columns(self) -> list[str]:
        return [
            part if isinstance(part, str) else part.name for part in self.partition_by
        ]

    @property
    def stored_schema(self) -> StructType:
        """All stored columns in the order Spark reads them: data first, then partition columns."""
        types = {field.name: field.dataType for field in self.schema}
        types |= {part.name: part.data_type for part in self._derived}
        data_cols = [
            name for name in self.schema.names if name not in self.partition_columns
        ]
        return build_schema(
            **{name: types[name] for name in data_cols + self.partition_columns}
        )

    @property
    def _derived(self) -> list[DerivedPartition]:
        return [
            part for part in self.partition_by if isinstance(part, DerivedPartition)
        ]

    def exists(self) -> bool:
        return files.any_entry(self.spark, self.path) is not None

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table (empty if never written). `predicate` may use derived partitions."""
        stored_df = self.read_stored()
        return self._own_columns(
            stored_df if predicate is None else stored_df.filter(predicate)
        )

    def read_stored(self) -> DataFrame:
        """Read the table including its derived partition columns."""
        if not self.exists():
            return empty_frame(self.spark, self.stored_schema)
        return self.spark.read.schema(self.stored_schema).parquet(self.path)

    def read_partitions(self, partitions: Iterable) -> DataFrame:
        """Read the given top-level partitions without listing any other partition's folder."""
        paths = (f"{self.path}/{folder}" for folder in self._folders(partitions))
        if not (
            existing_paths := [path for path in paths if files.exists(self.spark, path)]
        ):
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.stored_schema).option(
            "basePath", self.path
        )
        return self._own_columns(reader.parquet(*existing_paths))

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct top-level partition values (day, hour or bucket) as strings."""
        name = self.partition_columns[0]
        partition_col = (
            F.col(name).cast("string") if name in df.columns else self._outermost
        )
        return [value for (value,) in df.select(partition_col).distinct().collect()]

    def falls_in(self, partitions: Iterable) -> Column:
        """Return a predicate matching rows in the given top-level partitions."""
        return null_safe_isin(
            self._outermost, [None if p is None else str(p) for p in partitions]
        )

    def stream(self) -> DataFrame:
        """Stream rows from new files. Rows of a rewritten partition are emitted again."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.stored_schema).option(
            "ignoreMissingFiles", True
        )
        return self._own_columns(reader.parquet(self.path))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Select the stored columns and apply the table's write distribution."""
        stored_df = self._as_stored(df)
        partition_cols = self.partition_columns
        if not partition_cols or self.spread is WriteDistribution.AS_GIVEN:
            return stored_df
        if self.spread is WriteDistribution.ONE_FILE:
            return stored_df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        return stored_df.hint("rebalance", *partition_cols)

    def suited_to(self, df: DataFrame) -> Self:
        """Return this table tuned for a bulk write, with no shuffle if files stay large enough.

        Without a shuffle, each task writes one file per table partition that it has rows for. Only
        the partition columns of `df` are scanned to estimate the size of those files.
        """
        derived_cols = {part.name: part.value for part in self._derived}
        partition_values_df = df.withColumns(derived_cols).select(
            self.partition_columns
        )
        rows_per_file_df = partition_values_df.groupBy(
            F.spark_partition_id(), *self.partition_columns
        ).count()
        (avg_rows,) = rows_per_file_df.agg(F.avg("count")).first()
        return (
            replace(self, spread=WriteDistribution.AS_GIVEN)
            if (avg_rows or 0) >= MIN_FILE_ROWS
            else self
        )

    def append(self, df: DataFrame) -> None:
        self._writer(self.arranged(df)).mode("append").parquet(self.path)

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once, regardless of where a previous attempt failed.

        The batch is staged, and its files are then moved into the table. Unlike Spark's file sink,
        this leaves a plain folder whose partitions can later be rewritten in place.
        """
        commits_path = f"{self._staging_root}/appended"
        attempts_path = f"{self._staging_root}/appending"
        # Only the last batch is ever replayed, so two alternating commit markers are enough.
        commit_marker = f"{commits_path}/{batch_id % 2}"
        if files.exists(self.spark, commit_marker) and files.read_text_file(
            self.spark, commit_marker
        ) == str(batch_id):
            return
        ready_markers = files.matching(self.spark, attempts_path, f"{batch_id}-*/ready")
        ready_paths = (
            f"{attempts_path}/{posixpath.dirname(marker)}" for marker in ready_markers
        )
        pending_paths = [
            path
            for path in ready_paths
            if "applied" not in files.entries(self.spark, path)
        ]
        new_folder = (
            None
            if pending_paths
            else ManagedFolder(self.spark, attempts_path, str(batch_id))
        )
        staging_path = new_folder.path if new_folder else pending_paths[0]
        if new_folder:
            self._writer(self.arranged(df)).parquet(f"{staging_path}/rows")
            files.write_text_file(self.spark, f"{staging_path}/ready")
        self._move_in(f"{staging_path}/rows", self._files_in(f"{staging_path}/rows"))
        files.write_text_file(self.spark, commit_marker, str(batch_id))
        files.write_text_file(self.spark, f"{staging_path}/applied")
        if new_folder:
            new_folder.remove()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.recover()
        folders = files.entries(self.spark, self.path) if self.partition_by else []
        self._replace(self.arranged(df), folders)

    def replace(self, df: DataFrame, partitions: Iterable = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others in `partitions`."""
        self.recover()
        self._replace(self.arranged(df), self._folders(partitions))

    def upsert(
        self, df: DataFrame, key: Sequence[str], replaces: DataFrame | None = None
    ) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        Key matching is null-safe. Existing rows are looked up in the new row's partition, so use
        `replaces` to delete rows that are in another partition or have a different key.
        """
        self.recover()
        if not self.exists():
            self._replace(self.arranged(df), [])
            return
        changes_df = self._own_columns(df).withColumn("_is_new", F.lit(True))
        if replaces is not None:
            changes_df = changes_df.union(
                self._own_columns(replaces).withColumn("_is_new", F.lit(False))
            )
        with cached(changes_df):
            if not (affected_partitions := self.partitions_of(changes_df)):
                return
            changed_keys_df = changes_df.select(F.struct(*key).alias("_key"))
            unchanged_df = self.read_partitions(affected_partitions).join(
                changed_keys_df, F.struct(*key) == F.col("_key"), "left_anti"
            )
            self.rewrite(
                unchanged_df.union(self._own_columns(changes_df.filter("_is_new"))),
                affected_partitions,
            )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable,
        distribute: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Like `replace`, for a DataFrame derived from the table itself.

        A failure while swapping partitions could lose the only copy of some rows, so the new data
        is first written to a staging folder, from which `recover` can finish the swap.
        `distribute` repartitions the staged rows, overriding the table's `spread`.
        """
        staging = self._new_stage(partitions)
        self._own_columns(df).write.parquet(
            f"{staging.path}/rows", compression=self.codec
        )
        files.write_text_file(self.spark, f"{staging.path}/ready")
        self._apply(staging.path, distribute or self.arranged)
        staging.remove()

    def rewrite_as_given(self, df: DataFrame, partitions: Iterable) -> None:
        """Like `rewrite` without a shuffle, for a DataFrame that still has its scan partitioning.

        The staged files are moved into the table, so readers can see incomplete partitions during
        that final step.
        """
        staging = self._new_stage(partitions)
        self._writer(self._as_stored(df)).parquet(f"{staging.path}/files")
        files.write_text_file(self.spark, f"{staging.path}/ready")
        self._swap_in(staging.path)
        staging.remove()

    def recover(self) -> None:
        """Finish any interrupted rewrite. Call this before a read-modify-write."""
        for name in files.entries(self.spark, self._staging_root):
            staging_path = f"{self._staging_root}/{name}"
            entries = set(files.entries(self.spark, staging_path))
            if entries == {"folders", "ready", "rows"}:
                log.warning("Finishing an interrupted rewrite of %s", self.path)
                self._apply(staging_path, self.arranged)
            elif entries - {"overwritten"} == {"folders", "ready", "files"}:
                log.warning("Finishing an interrupted rewrite of %s", self.path)
                self._swap_in(staging_path)

    @property
    def _staging_root(self) -> str:
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, "_staging", name)

    @property
    def _outermost(self) -> Column:
        first = self.partition_by[0]
        return (F.col(first) if isinstance(first, str) else first.value).cast("string")

    def _new_stage(self, partitions: Iterable) -> ManagedFolder:
        staging = ManagedFolder(self.spark, self._staging_root, "rewrite")
        files.write_text_file(
            self.spark, f"{staging.path}/folders", json.dumps(self._folders(partitions))
        )
        return staging

    def _files_in(self, data_path: str) -> list[str]:
        return files.matching(
            self.spark, data_path, "*=*/" * len(self.partition_by) + "part-*"
        )

    def _move_in(self, data_path: str, paths: Iterable[str]) -> None:
        def move_file(path: str) -> None:
            files.move(self.spark, f"{data_path}/{path}", f"{self.path}/{path}")

        run_concurrently(self.spark, *(partial(move_file, path) for path in paths))

    def _swap_in(self, staging_path: str) -> None:
        """Overwrite each partition from its last staged file, then move in the remaining files."""
        data_path = f"{staging_path}/files"
        paths = self._files_in(data_path)
        last_files = set({posixpath.dirname(path): path for path in paths}.values())
        if not files.exists(self.spark, f"{staging_path}/overwritten"):
            reader = self.spark.read.schema(self.stored_schema).option(
                "basePath", data_path
            )
            source_paths = [
                files.escape_glob(f"{data_path}/{path}") for path in last_files
            ]
            df = (
                reader.parquet(*source_paths)
                if source_paths
                else empty_frame(self.spark, self.schema)
            )
            folders = json.loads(
                files.read_text_file(self.spark, f"{staging_path}/folders")
            )
            self._replace(self._as_stored(df), folders)
            # Once files have been moved out of staging, repeating the overwrite would lose them.
            files.write_text_file(self.spark, f"{staging_path}/overwritten")
        self._move_in(data_path, set(paths) - last_files)
        files.write_text_file(self.spark, f"{staging_path}/applied")

    def _apply(
        self, staging_path: str, distribute: Callable[[DataFrame], DataFrame]
    ) -> None:
        folders = json.loads(
            files.read_text_file(self.spark, f"{staging_path}/folders")
        )
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        self._replace(distribute(staged_df), folders)
        files.write_text_file(self.spark, f"{staging_path}/applied")

    def _folders(self, partitions: Iterable) -> list[str]:
        values = [
            files.NULL_PARTITION if value is None else value for value in partitions
        ]
        return [f"{self.partition_columns[0]}={value}" for value in values]

    def _replace(self, stored_df: DataFrame, folders: list[str]) -> None:
        # Dynamic overwrite skips partitions that receive no rows. Detect them by checking whether
        # an old file still exists after the write, which avoids a second pass over the data.
        old_files = {
            path: files.any_entry(self.spark, path) for path in self._innermost(folders)
        }
        writer = (
            self._writer(stored_df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)
        stale_paths = [
            path
            for path, old in old_files.items()
            if old and files.exists(self.spark, old)
        ]
        run_concurrently(
            self.spark, *(partial(self._empty, path) for path in stale_paths)
        )

    def _innermost(self, folders: list[str]) -> list[str]:
        paths = [f"{self.path}/{name}" for name in folders]
        for _ in self.partition_by[1:]:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.entries(self.spark, path)
            ]
        return paths

    def _empty(self, partition_path: str) -> None:
        empty_df = empty_frame(self.spark, self.schema).drop(*self.partition_columns)
        empty_df.write.mode("overwrite").parquet(partition_path)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self.schema.names))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self._own_columns(df).withColumns(
            {p.name: p.value for p in self._derived}
        )

    def _writer(self, stored_df: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            stored_df = stored_df.sortWithinPartitions(
                *self.partition_columns, *self.sort_by
            )
        return stored_df.write.option("compression", self.codec).partitionBy(
            *self.partition_columns
        )


def store(df: DataFrame, path: str, **layout) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, df.schema.toNullable(), **layout)
    table.overwrite(df)
    return table.read()
