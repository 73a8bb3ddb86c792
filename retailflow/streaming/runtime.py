"""Start and monitor streaming queries, each with its own checkpoint."""

import dataclasses
import logging
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retailflow.session import tune_session
from retailflow.sources.scratch import scratch_scope
from retailflow.sources.tables import Table

log = logging.getLogger(__name__)

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamGroup:
    """The streaming queries of one job, which all stop if any fails. Create one with `running`.

    Without a `trigger_interval`, each query processes the available data and then terminates.
    """

    checkpoint_root: str
    trigger_interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)
    _logged_until: dict[str, str] = field(default_factory=dict)

    def every(self, interval: str) -> Self:
        """Return a view of this group with another trigger interval, for less frequent refreshes.

        The interval is ignored if the group has no `trigger_interval`.
        """
        return dataclasses.replace(
            self, trigger_interval=self.trigger_interval and interval
        )

    def append(self, name: str, df: DataFrame, table: Table) -> None:
        """Append a stream to a table exactly once.

        The table must never be rewritten, because readers rely on the file sink's metadata log.
        """
        writer = (
            table.arranged(df).writeStream.format("parquet").option("path", table.path)
        )
        self._start(name, df, writer.partitionBy(*table.partition_columns))

    def upsert(
        self,
        name: str,
        aggregated_df: DataFrame,
        table: Table,
        key_columns: Sequence[str],
    ) -> None:
        """Upsert a streaming aggregate into a table, keeping one current row per key."""
        self.each_batch(
            name,
            aggregated_df,
            lambda batch_df: table.upsert(batch_df, key_columns),
            mode="update",
        )

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Call `process_batch` on each micro-batch. It must tolerate a replay of the last batch."""
        self.each_numbered_batch(
            name, df, lambda batch_df, _: process_batch(batch_df), mode
        )

    def each_numbered_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Like `each_batch`, but also pass the batch id, which stays the same on replay."""

        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        self._start(
            name, df, df.writeStream.outputMode(mode).foreachBatch(process_and_clean_up)
        )

    def catch_up(self) -> None:
        """Wait for the started queries to finish if the group has no `trigger_interval`.

        Call this before starting downstream queries, so that their input is complete.
        """
        if self.trigger_interval is None:
            self.wait()

    def wait(self) -> None:
        """Block until all queries terminate, logging their progress. Raises if any query fails."""
        active_queries = list(self.queries)
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(_POLL_SECONDS):
                    active_queries.remove(query)
                self._log_new_batches(query)

    def _log_new_batches(self, query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        last_logged_ts = self._logged_until.get(query.name, "")
        if last_progress is None or last_progress.timestamp == last_logged_ts:
            return
        for progress in query.recentProgress:
            if progress.timestamp <= last_logged_ts:
                continue
            self._logged_until[query.name] = progress.timestamp
            if progress.numInputRows:
                log.info(
                    "%s: batch %d read %d rows",
                    query.name,
                    progress.batchId,
                    progress.numInputRows,
                )
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "%s: batch %d dropped late events", query.name, progress.batchId
                )

    def _start(self, name: str, df: DataFrame, writer: DataStreamWriter) -> None:
        tune_session(df.sparkSession)
        if self.trigger_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger_interval)
        # Active query names must be unique, even when one session runs the same job for two lakes.
        query = (
            writer.queryName(f"{name}-{zlib.crc32(self.checkpoint_root.encode()):08x}")
            .option("checkpointLocation", f"{self.checkpoint_root}/{name}")
            .start()
        )
        self.queries.append(query)
        log.info("%s: %s", query.name, query.status["message"])


@contextmanager
def running(
    checkpoint_root: str, trigger_interval: str | None = None
) -> Iterator[StreamGroup]:
    """Yield a `StreamGroup` and await its queries on exit. Any failure stops all of them."""
    streams = StreamGroup(checkpoint_root, trigger_interval)
    try:
        yield streams
        streams.wait()
    finally:
        for query in streams.queries:
            query.stop()
