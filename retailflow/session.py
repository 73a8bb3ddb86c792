"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings do not affect results, so they are also applied to externally created sessions.
RUNTIME_DEFAULTS = {
    # Writes have per-file overhead. Late events create hundreds of tiny partitions, and at the
    # default of 1 MB a single task would write them all sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Each task sorts its rows before a partitioned write. Events take over ten times their
    # on-disk size in memory, so at the default of 128 MB that sort would spill.
    "spark.sql.files.maxPartitionBytes": "48m",
    # Keep streaming state on executor disks instead of the heap, and checkpoint incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_CONCURRENT_JOBS = 32

_tuned_sessions: WeakSet[SparkSession] = WeakSet()


def build_session(
    name: str = "retailflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def tune_session(spark: SparkSession) -> None:
    """Apply runtime defaults for event jobs without overriding explicitly configured values."""
    if spark in _tuned_sessions:
        return
    parallelism = str(spark.sparkContext.defaultParallelism)
    # Run partition discovery with one task per core rather than one task per directory.
    _set_conf_defaults(
        spark, RUNTIME_DEFAULTS | {_LISTING_PARALLELISM_KEY: parallelism}
    )
    tune_shuffles(spark)
    _tuned_sessions.add(spark)


def tune_shuffles(spark: SparkSession) -> None:
    """Apply only the shuffle defaults of `tune_session`.

    These also suit jobs that use neither streaming nor partitioned tables.
    """
    defaults = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    if is_local(spark):
        # Each shuffle partition needs a task, plus a state store when streaming, so the default
        # of 200 is slow on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    _set_conf_defaults(spark, defaults)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Return results in input order. If an action fails, raise its exception after all have finished.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
