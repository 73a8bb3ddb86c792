"""Discover partitioned Parquet directories and keep catalog tables in sync with them.

A crawl reads only metadata: directory names and the file footers of new partitions. The catalog
stores each top-level partition's modification time, so a crawl can skip unchanged directories.
"""

import itertools
import logging
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from retailflow.operators.joins import union_all
from retailflow.schemas import BIGINT, INT, TEXT, build_schema
from retailflow.session import run_concurrently, tune_session
from retailflow.sources import catalog, files
from retailflow.sources.catalog import sql_string_literal, quoted
from retailflow.sources.scratch import scratch_folder
from retailflow.sources.tables import empty_frame

log = logging.getLogger(__name__)

# All other partition keys are strings. Type inference would turn the category "007" into 7.
PARTITION_TYPES = {
    "date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "hour": "int",
}
DEPRECATED_COMMENT = "Deprecated: the newest folders no longer have this column"

_PARTITIONS_PER_STATEMENT = 1000
# Prefix of the table property that stores a top-level directory's modification time.
_CRAWLED_PROPERTY_PREFIX = "crawled."
# Prefix of the fallback column for partition values that are not valid directory names.
_FALLBACK_COLUMN_PREFIX = "odd_"

COLUMN_CHANGE = build_schema(
    column_name=TEXT, data_type=TEXT, state=TEXT, total_rows=BIGINT, filled_rows=BIGINT
)

# A partition's (key, value) pairs, ordered from the top-level directory to the leaf.
Partition = tuple[tuple[str, str | None], ...]


@dataclass(frozen=True)
class CrawlResult:
    """The new partitions found by one crawl of a table, and the merged schema of their files."""

    table: str
    new_partitions: list[Partition]
    columns: StructType


def crawl_layer(
    spark: SparkSession,
    database: str,
    layer_folder: str,
    only: Collection | None = None,
) -> list[CrawlResult]:
    """Crawl every table directory in a lake layer."""
    folders = (f"{layer_folder}/{name}" for name in files.entries(spark, layer_folder))
    crawl_tasks = (
        partial(crawl_table, spark, database, folder, only) for folder in folders
    )
    return run_concurrently(spark, *crawl_tasks)


def crawl_table(
    spark: SparkSession, database: str, folder: str, only: Collection | None = None
) -> CrawlResult:
    """Register a directory as a table of the same name, or add its new partitions and columns.

    Columns missing from the new partitions are marked as deprecated and keep their existing values.
    If partition keys have fallback columns, the `<table>_restored` view exposes the original values.
    Pass the changed dates in `only` to limit the crawl; this is needed on storage without directory
    modification times. An interrupted crawl is safe to rerun.
    """
    folder = files.qualify_path(spark, folder)
    table = posixpath.basename(folder)
    qualified_name = catalog.qualified_name(database, table)
    crawled = _get_crawled_folders(spark, qualified_name)
    changed = {
        top_dir: mtime
        for top_dir, mtime in files.modification_times(spark, folder).items()
        if "=" in top_dir and (not mtime or crawled.get(top_dir) != mtime)
    }
    if crawled and only is not None:
        requested_values = {None if value is None else str(value) for value in only}
        changed = {
            top_dir: changed[top_dir]
            for top_dir in changed
            if _partition(top_dir)[0][1] in requested_values
        }
    new_paths = _find_new_partition_paths(
        spark, qualified_name, folder, sorted(changed), crawled
    )
    file_schema = (
        _register_partitions(spark, database, table, folder, new_paths, bool(crawled))
        if new_paths
        else StructType()
    )
    if changed and (crawled or new_paths):
        properties = (
            f"{sql_string_literal(_CRAWLED_PROPERTY_PREFIX + top_dir)} = '{mtime}'"
            for top_dir, mtime in changed.items()
        )
        spark.sql(
            f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ({', '.join(properties)})"
        )
    if crawled:
        spark.catalog.refreshTable(qualified_name)
    return CrawlResult(table, [_partition(path) for path in new_paths], file_schema)


def deprecated_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    schema = spark.table(catalog.qualified_name(database, table)).schema
    return [field.name for field in schema if _is_deprecated(field)]


def summarize_partitions(
    spark: SparkSession,
    database: str,
    crawl_history: Sequence[Sequence[CrawlResult]],
    key_schema: StructType,
) -> DataFrame:
    """Return one row per partition registered by a layer's crawls, keyed by `key_schema`.

    `crawl` is the 1-based index of the crawl that found the partition. `row_count` is queried
    through the catalog, so it reflects what SQL readers see.
    """
    schema = build_schema(build_schema(table_name=TEXT), key_schema, crawl=INT)
    partition_rows = [
        {"table_name": crawl.table, "crawl": str(crawl_number), **dict(partition)}
        for crawl_number, crawls in enumerate(crawl_history, start=1)
        for crawl in crawls
        for partition in crawl.new_partitions
    ]
    arrow_table = pa.Table.from_pylist(
        partition_rows, pa.schema(dict.fromkeys(schema.names, pa.string()))
    )
    typed_cols = (F.col(field.name).cast(field.dataType) for field in schema)
    dfs = [spark.createDataFrame(arrow_table).select(*typed_cols)]
    for table, row in {row["table_name"]: row for row in partition_rows}.items():
        table_df = spark.table(catalog.qualified_name(database, table))
        table_keys = [key for key in key_schema.names if key in row]
        fallback_cols = [
            _FALLBACK_COLUMN_PREFIX + key
            for key in table_keys
            if _FALLBACK_COLUMN_PREFIX + key in table_df.columns
        ]
        dfs.append(
            table_df.select(
                F.lit(table).alias("table_name"), *table_keys, *fallback_cols
            )
        )
    combined_df = union_all(dfs)
    restorable_keys = [
        key
        for key in key_schema.names
        if _FALLBACK_COLUMN_PREFIX + key in combined_df.columns
    ]
    counts_df = combined_df.groupBy("table_name", *key_schema.names).agg(
        F.min("crawl").alias("crawl"),
        F.count_if(F.isnull("crawl")).alias("row_count"),
        *(
            F.max(_FALLBACK_COLUMN_PREFIX + key).alias(_FALLBACK_COLUMN_PREFIX + key)
            for key in restorable_keys
        ),
    )
    restored_cols = {
        k: F.when(F.isnotnull(k), F.coalesce(_FALLBACK_COLUMN_PREFIX + k, k))
        for k in restorable_keys
    }
    return counts_df.withColumns(restored_cols).select(*schema.names, "row_count")


def column_changes(
    spark: SparkSession, database: str, previous: CrawlResult, current: CrawlResult
) -> DataFrame:
    """Label columns `kept`, `added` or `deprecated` between crawls, with total and non-null counts."""
    fields = {field.name: field for field in [*previous.columns, *current.columns]}
    if not fields:
        return empty_frame(spark, COLUMN_CHANGE)

    def get_column_state(name: str) -> str:
        if name not in current.columns.names:
            return "deprecated"
        return "kept" if name in previous.columns.names else "added"

    def build_column_stats(field: StructField) -> Column:
        labels = map(
            F.lit,
            (field.name, field.dataType.simpleString(), get_column_state(field.name)),
        )
        return F.struct(*labels, F.count("*"), F.count(quoted(field.name))).cast(
            COLUMN_CHANGE
        )

    table_df = spark.table(catalog.qualified_name(database, current.table))
    column_stats = F.array(*map(build_column_stats, fields.values())).alias("columns")
    return table_df.agg(column_stats).select(F.inline("columns"))


def _register_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    folder: str,
    new_paths: list[str],
    is_registered: bool,
) -> StructType:
    """Register the partitions at `new_paths` and return the merged schema of their files."""
    tune_session(spark)
    # Ignore corrupt files, because a file that is still being written has no footer yet.
    reader = spark.read.options(
        mergeSchema=True, ignoreCorruptFiles=True, recursiveFileLookup=True
    )
    file_schema = reader.parquet(
        *(files.escape_glob(f"{folder}/{path}") for path in new_paths)
    ).schema
    qualified_name = catalog.qualified_name(database, table)
    partition_keys = [key for key, _ in _partition(new_paths[0])]
    if is_registered:
        _update_columns(spark, qualified_name, file_schema, partition_keys)
        for paths in itertools.batched(new_paths, _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(_partition_clause(folder, path) for path in paths)
            spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {clauses}")
    else:
        catalog.create_database(spark, database)
        _create_external_table(
            spark, qualified_name, folder, file_schema, partition_keys
        )
    if restorable_keys := [
        key
        for key in partition_keys
        if _FALLBACK_COLUMN_PREFIX + key in file_schema.names
    ]:
        column_pairs = {
            quoted(key): f"{quoted(_FALLBACK_COLUMN_PREFIX + key)}, {quoted(key)}"
            for key in restorable_keys
        }
        restored_sql = ", ".join(
            f"coalesce({pair}) AS {key}" for key, pair in column_pairs.items()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {catalog.qualified_name(database, f'{table}_restored')} AS "
            f"SELECT * EXCEPT ({', '.join(column_pairs.values())}), {restored_sql} FROM {qualified_name}"
        )
    log.info("%s: registered %d new partitions", qualified_name, len(new_paths))
    return file_schema


def _create_external_table(
    spark: SparkSession,
    qualified_name: str,
    folder: str,
    file_schema: StructType,
    partition_keys: list[str],
) -> None:
    column_defs = [_column_ddl(field) for field in file_schema]
    column_defs += [
        f"{quoted(key)} {PARTITION_TYPES.get(key, 'string')}" for key in partition_keys
    ]
    # A table created directly on a file sink's output directory would lose its partition keys.
    catalog.create_table(
        spark,
        qualified_name,
        scratch_folder(spark, "empty-table"),
        column_defs,
        partition_keys,
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {sql_string_literal(folder)}")
    spark.catalog.recoverPartitions(qualified_name)


def _update_columns(
    spark: SparkSession,
    qualified_name: str,
    file_schema: StructType,
    partition_keys: list[str],
) -> None:
    existing_fields = {
        field.name: field
        for field in spark.table(qualified_name).schema
        if field.name not in partition_keys
    }
    for field in file_schema:
        if field.name in existing_fields and _column_ddl(field) != _column_ddl(
            existing_fields[field.name]
        ):
            raise ValueError(
                f"{qualified_name}: new folders have changed the type of {field.name}"
            )
    added_fields = [field for field in file_schema if field.name not in existing_fields]
    if added_fields:
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD COLUMNS ({', '.join(map(_column_ddl, added_fields))})"
        )
    for field in existing_fields.values():
        is_missing = field.name not in file_schema.names
        if is_missing != _is_deprecated(field):
            comment = sql_string_literal(DEPRECATED_COMMENT if is_missing else "")
            spark.sql(
                f"ALTER TABLE {qualified_name} ALTER COLUMN {quoted(field.name)} COMMENT {comment}"
            )


def _is_deprecated(field: StructField) -> bool:
    return field.metadata.get("comment") == DEPRECATED_COMMENT


def _column_ddl(field: StructField) -> str:
    return f"{quoted(field.name)} {field.dataType.simpleString()}"


def _get_crawled_folders(spark: SparkSession, qualified_name: str) -> dict[str, int]:
    """Return the top-level directories and modification times recorded by completed crawls."""
    if not spark.catalog.tableExists(qualified_name):
        return {}
    properties = spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
    return {
        key.removeprefix(_CRAWLED_PROPERTY_PREFIX): int(mtime)
        for key, mtime in properties
        if key.startswith(_CRAWLED_PROPERTY_PREFIX)
    }


def _find_new_partition_paths(
    spark: SparkSession,
    qualified_name: str,
    folder: str,
    top_dirs: list[str],
    crawled: Collection[str],
) -> list[str]:
    """Return the `key=value/...` paths of unregistered leaf partitions without listing their files."""
    level_globs = []
    entry = top_dirs and files.any_entry(spark, f"{folder}/{top_dirs[0]}")
    while entry and "=" in posixpath.basename(entry):
        level_globs.append("*=*")
        entry = files.any_entry(spark, entry)
    if not level_globs:
        return [top_dir for top_dir in top_dirs if top_dir not in crawled]
    new_paths = []
    for top_dir in top_dirs:
        registered = (
            _registered_partitions(spark, qualified_name, top_dir)
            if top_dir in crawled
            else set()
        )
        subpaths = files.matching(spark, f"{folder}/{top_dir}", "/".join(level_globs))
        new_paths += [
            path
            for subpath in subpaths
            if _partition(path := f"{top_dir}/{subpath}") not in registered
        ]
    return new_paths


def _registered_partitions(
    spark: SparkSession, qualified_name: str, top_dir: str
) -> set[Partition]:
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {qualified_name} {_partition_spec(top_dir)}"
    )
    return {_partition(path) for (path,) in partitions_df.collect()}


def _partition(path: str) -> Partition:
    parts = (part.split("=", 1) for part in path.split("/"))
    return tuple(
        (key, None if value == files.NULL_PARTITION else unquote(value))
        for key, value in parts
    )


def _partition_spec(path: str) -> str:
    spec = ", ".join(
        f"{quoted(key)} = {sql_string_literal(files.NULL_PARTITION if value is None else value)}"
        for key, value in _partition(path)
    )
    return f"PARTITION ({spec})"


def _partition_clause(folder: str, path: str) -> str:
    return f"{_partition_spec(path)} LOCATION {sql_string_literal(f'{folder}/{path}')}"
