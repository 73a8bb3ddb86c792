"""Generate large test rows and measure a job's local shuffle and output bytes."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.operators.enrich import process_activity
from tests.support import shop


def session_without_broadcast_joins(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, so small DataFrames join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def generate_large_activity_df(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate one day of processed events in eight partitions, with synthetic IDs and page URLs."""
    template_df = shop.create_df(
        spark, shop.landed([shop.activity()]), schemas.LANDED_ACTIVITY
    )
    id_string = F.col("id").cast("string")
    column_overrides = {
        "kafka_offset": F.col("id"),
        "event_id": F.md5(id_string),
        "user_id": F.format_string("u%d", F.col("id") % 100),
        "page_url": F.concat(F.sha2(id_string, 512), F.sha2(id_string, 384)),
    }
    events_df = spark.range(start, end, numPartitions=8).crossJoin(
        F.broadcast(template_df)
    )
    return process_activity(events_df.withColumns(column_overrides))


def get_parquet_size_bytes(path: str) -> int:
    return sum(file.stat().st_size for file in Path(path).rglob("*.parquet"))


def measure_shuffle_and_output_bytes(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run a job and return the total shuffle and output bytes it writes."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    get_fs_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]
    shuffle_file_stats = {}

    def get_bytes_written() -> int:
        return sum(fs_stats.getBytesWritten() for fs_stats in get_fs_statistics())

    start_time = time.time()
    initial_bytes_written = get_bytes_written()
    is_done = False
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        # Spark cleans up shuffle files during execution, so poll their sizes while the job runs.
        while not is_done:
            is_done = bool(wait([future], timeout=0.01).done)
            for file in (
                file
                for local_dir in local_dirs
                for file in local_dir.glob("*/shuffle_*.data")
            ):
                with suppress(FileNotFoundError):
                    shuffle_file_stats[file] = file.stat()
        future.result()
    shuffle_sizes = (
        stat.st_size
        for stat in shuffle_file_stats.values()
        if stat.st_mtime >= start_time
    )
    return sum(shuffle_sizes) + get_bytes_written() - initial_bytes_written
