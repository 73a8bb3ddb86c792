"""Skew-resistant running sums and previous/next values over each key's history.

A window partitioned by user sends all rows of a hot key, such as a shared kiosk account, to one
task. A timeline splits each history into slices (by time or offset) and partitions the window by
key and slice. State from other slices is computed from one summary row per slice and prepended as a
seed row. Each window partition therefore holds at most one slice, or one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregation over a timeline. See `running_sum`, `preceding` and `following`."""

    value: Column
    accumulate: Callable[[str], Column]
    summarize: Callable[[str, Column], Column]
    includes_current: bool = False
    backwards: bool = False

    def in_order(self, *columns: str) -> list[Column]:
        return [F.desc(name) if self.backwards else F.asc(name) for name in columns]


def running_sum(column: ColumnOrName) -> Scan:
    """Build a scan for the sum through the current row, null until the first non-null value."""
    return Scan(
        as_column(column), F.sum, lambda name, _: F.sum(name), includes_current=True
    )


def preceding(column: ColumnOrName) -> Scan:
    """Build a scan for the previous non-null value. Acts as an as-of join on unioned DataFrames."""
    return Scan(as_column(column), _last_non_null, F.max_by)


def following(column: ColumnOrName) -> Scan:
    """Build a scan for the next non-null value."""
    return Scan(as_column(column), _last_non_null, F.min_by, backwards=True)


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys` and sorted by `order`. Ties must not affect the result.

    `slice_by` must be non-decreasing in that order, such as a timestamp truncated to the hour.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column

    def annotate(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one new column per scan. `rows` is read twice, so drop unneeded columns first."""
        inputs = {name: scan.value for name, scan in scans.items()}
        sliced = rows.withColumns(
            inputs | {"_slice": self.slice_by, "_carried": F.lit(False)}
        )
        seeded = sliced.unionByName(
            self._carried_in(sliced, scans), allowMissingColumns=True
        )
        results = {}
        for name, scan in scans.items():
            window = (
                Window.partitionBy(*self.keys, "_slice")
                .orderBy(F.desc("_carried"), *scan.in_order(*self.order))
                .rowsBetween(
                    Window.unboundedPreceding, 0 if scan.includes_current else -1
                )
            )
            results[name] = scan.accumulate(name).over(window)
        return (
            seeded.withColumns(results)
            .filter(~F.col("_carried"))
            .drop("_slice", "_carried")
        )

    def _carried_in(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Build a seed row for each slice that carries over state from the key's other slices."""
        aggregates, seed_columns = [], {}
        for name, scan in scans.items():
            sort_key = F.when(F.col(name).isNotNull(), F.struct(*self.order))
            aggregates.append(scan.summarize(name, sort_key).alias(name))
            cross_slice_window = (
                Window.partitionBy(*self.keys)
                .orderBy(*scan.in_order("_slice"))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            seed_columns[name] = scan.accumulate(name).over(cross_slice_window)
        return (
            sliced.groupBy(*self.keys, "_slice")
            .agg(*aggregates)
            .withColumns(seed_columns | {"_carried": F.lit(True)})
            .dropna(how="all", subset=list(scans))
        )
