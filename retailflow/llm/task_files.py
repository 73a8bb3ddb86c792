"""Direct binary file I/O from tasks, for formats that have no Spark writer.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of
one successful attempt per task to the folder's manifest, and readers open only the listed files.
Files from failed or duplicate attempts are therefore never read, and nothing is renamed or deleted.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from retailflow.sources import files

_MANIFEST = "manifest"


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its fully qualified path for use on executors."""
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def new_file_name(file_index: int, suffix: str) -> str:
    """Return a unique name for a task's file. Names sort by partition, then by `file_index`."""
    partition_id = TaskContext.get().partitionId()
    return f"shard-{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex}{suffix}"


def create(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_for_reading(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def commit_manifest(manifest: DataFrame, folder: str) -> None:
    """Write the manifest, triggering the file writes. Fails if the folder already has one."""
    manifest.write.parquet(f"{folder}/{_MANIFEST}")


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{folder}/{_MANIFEST}"))


def repartition_by_file(listing: DataFrame) -> DataFrame:
    """Repartition by file count, since Spark would size tasks by the listing, not by the files."""
    return listing.repartition(max(listing.count(), 1))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:/*", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
