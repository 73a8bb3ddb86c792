"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re

from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme.

    The catalog would otherwise resolve a relative path against its own directory.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers interpret paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted non-hidden entry names, or an empty list if the directory does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if _is_visible(name))


def modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each non-hidden entry to its modification time, or 0 if the file system reports none."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    mtimes = {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }
    return {name: mtime for name, mtime in mtimes.items() if _is_visible(name)}


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted paths matching a glob pattern such as `*/*`, relative to `folder`."""
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one non-hidden entry, if any, without listing the entire directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        status_iter = fs.listStatusIterator(hadoop_path)
        while status_iter.hasNext():
            name = status_iter.next().getPath().getName()
            if _is_visible(name):
                return f"{folder}/{name}"
    return None


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata or marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
