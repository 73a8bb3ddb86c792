"""Rebuild date partitions of the processed tables from the raw layer, e.g. after a bad release."""

from functools import partial

from retailflow.period import Period, collect_distinct_days
from retailflow.schemas import EVENT_SCHEMAS
from retailflow.session import run_concurrently
from retailflow.sources.lake import Lake
from retailflow.streaming.ingest import processed_outputs


def reprocess(lake: Lake, period: Period) -> None:
    """Overwrite the processed rows for `period` in place, without reading or writing other days.

    Pause ingestion after a completed batch before running this; it resumes from its checkpoint.
    The raw layer is not modified, so an interrupted run is safe to retry.
    """
    if lake.lacks_raw_layer():
        raise ValueError(f"{lake.root} has no raw tables to rebuild from")
    overwrite_tasks = [
        partial(table.replace, df, collect_distinct_days(table.read(period.contains())))
        for topic in EVENT_SCHEMAS
        for table, df in processed_outputs(
            lake, topic, lake.raw(topic).read(period.contains())
        )
    ]
    run_concurrently(lake.spark, *overwrite_tasks)
    lake.refresh()
