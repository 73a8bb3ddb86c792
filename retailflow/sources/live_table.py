"""Keyed merge-on-read tables whose streaming write cost depends on batch size, not table size."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.dedupe import first_per_key
from retailflow.operators.joins import union_all
from retailflow.schemas import BIGINT, BOOLEAN, INT, build_schema
from retailflow.sources.scratch import cached
from retailflow.sources.tables import WriteDistribution, Table

COMPACTION_INTERVAL_BATCHES = 100


@dataclass(frozen=True)
class LiveTable:
    """A `base` table plus a change log of the last `fold_every` batches under `changes_path`.

    A batch writes only its own changes, and readers take the latest version of each `key`. The
    change log is a ring buffer of partitions, so a replayed batch overwrites its own slot. Before
    the buffer wraps around, it is compacted into the base. A row's key must determine its base
    partition.

    The latest version has the greatest `version` columns, with ties going to the latest batch.
    """

    base: Table
    changes_path: str
    key: Sequence[str]
    version: Sequence[str] = ()
    fold_every: int = COMPACTION_INTERVAL_BATCHES

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._current(self.base.read(), self._ring.read())

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the current snapshot of the given base partitions."""
        changes_df = self._ring.read(self.base.falls_in(partitions))
        return self._current(self.base.read_partitions(partitions), changes_df)

    def read_before(self, batch_id: int, partitions: Collection) -> DataFrame:
        """Read partitions as they were before a batch, even on replay. For the writer only."""
        self.base.recover()
        changes_df = self._ring.read(
            self.base.falls_in(partitions) & (F.col("batch") < batch_id)
        )
        return self._current(self.base.read_partitions(partitions), changes_df)

    def write(
        self, batch_id: int, upserts_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Write a batch's upserts and deletes. Every batch must call this, even an empty one."""
        if batch_id and batch_id % self.fold_every == 0:
            self._fold(before=batch_id)
        changes_df = upserts_df.withColumn("removed", F.lit(False))
        if removed is not None:
            changes_df = union_all(
                [changes_df, removed.withColumn("removed", F.lit(True))]
            )
        slot = batch_id % self.fold_every
        metadata_cols = {"batch": F.lit(batch_id).cast(BIGINT), "turn": F.lit(slot)}
        self._ring.replace(changes_df.withColumns(metadata_cols), [slot])

    @property
    def _ring(self) -> Table:
        schema = build_schema(self.base.schema, removed=BOOLEAN, batch=BIGINT, turn=INT)
        return Table(
            self.base.spark,
            self.changes_path,
            schema,
            ["turn"],
            spread=WriteDistribution.AS_GIVEN,
        )

    def _fold(self, before: int) -> None:
        self.base.recover()
        changes_df = self._ring.read(F.col("batch") < before)
        with cached(self._newest(changes_df)) as latest_df:
            if affected_partitions := self.base.partitions_of(latest_df):
                base_df = self.base.read_partitions(affected_partitions)
                self.base.rewrite(
                    self._current(base_df, latest_df), affected_partitions
                )

    def _current(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = self._newest(union_all([base_df, changes_df]))
        return latest_df.filter("removed IS NOT TRUE").select(self.base.schema.names)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_first = [F.desc_nulls_last(name) for name in (*self.version, "batch")]
        return first_per_key(versions_df, self.key, [*latest_first, "removed"])
