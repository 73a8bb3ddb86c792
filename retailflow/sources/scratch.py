"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from retailflow.session import is_local
from retailflow.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Step = Callable[..., DataFrame]

# Cleans up DataFrames materialized in the current scope. If unset, they last until application exit.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


class ManagedFolder:
    """A new, uniquely named folder under `parent`. This library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = files.resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions may omit it."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that lasts until application exit, regardless of the current scope."""
    return _new_folder(spark, prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the DataFrames materialized inside the block when it exits."""
    with ExitStack() as stack, _cleanup_scope(stack):
        yield


def output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return `output_path` if given, or a new scratch folder for a one-off run."""
    return output_path or scratch_folder(spark, "output")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage.

    Unlike a cache, the result survives executor loss, and Spark knows its actual size when
    choosing a join strategy. It lasts until the enclosing `scratch_scope`, if any, exits.
    """
    return _written(rows, _new_folder(rows.sparkSession, prefix))


def materialized(prefix: str) -> Callable[[Step], Step]:
    """Decorate a function to `materialize` its result and clean up its intermediate data."""

    def decorator(func: Step) -> Step:
        @wraps(func)
        def wrapper(*args, **kwargs) -> DataFrame:
            with ExitStack() as stack:
                with _cleanup_scope(stack):
                    result_df = func(*args, **kwargs)
                return materialize(result_df, prefix)

        return wrapper

    return decorator


class IterationCheckpoint:
    """Checkpoints a DataFrame between loop iterations, retaining only the latest checkpoint."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._newest: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        folder = _new_folder(rows.sparkSession, self._purpose)
        checkpoint_df = _written(rows, folder)
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _cleanup_scope(owner: ExitStack) -> Iterator[None]:
    token = _cleanup_stack.set(owner)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


def _new_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(spark, shared_root(spark), prefix)
    folder.remove_at_exit()
    return folder


def _written(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.escape_glob(folder.path)
    )
