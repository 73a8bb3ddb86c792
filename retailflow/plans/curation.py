"""Build curated daily summaries from processed events: daily runs, backfills and restatements.

Every write overwrites whole days, so all of these jobs are idempotent.
"""

import datetime as dt
import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.functions import money
from retailflow.operators import summaries
from retailflow.operators.dedupe import LOG_ORDER
from retailflow.operators.joins import union_all, union_labelled
from retailflow.period import (
    ALL_DAYS,
    Period,
    create_dates_df,
    collect_distinct_days,
    date_in,
)
from retailflow.quality import constraints
from retailflow.quality.duplicates import count_duplicates
from retailflow.schemas import DATE, build_schema
from retailflow.session import run_concurrently
from retailflow.sources.dataset import EventTables, event_dates
from retailflow.sources.lake import Lake
from retailflow.sources.tables import Table
from retailflow.warehouse import model
from retailflow.warehouse.external import DayLoad, SqlTarget, load_day
from retailflow.warehouse.loads import replace_summary_days
from retailflow.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Backfill batch size, which limits how many days are reprocessed after an interruption.
DAYS_PER_STEP = 7


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a curated table, including its source and the measure for its control total."""

    warehouse_table: model.TableModel
    schema: StructType
    source: Callable[[EventTables, Period], DataFrame]
    repeat_key: Sequence[str]
    build: Callable[[DataFrame], DataFrame]
    control: str

    @property
    def name(self) -> str:
        return self.warehouse_table.name

    def table(self, lake: Lake) -> Table:
        return lake.curated(self.name, self.schema)


SALES = SummarySpec(
    model.DAILY_SALES,
    summaries.DAILY_SALES,
    source=lambda events, period: events.purchases(period),
    repeat_key=summaries.EVENT_KEY,
    build=summaries.daily_sales,
    control="gross_revenue",
)
CATEGORIES = SummarySpec(
    model.CATEGORY_PERFORMANCE,
    summaries.CATEGORY_PERFORMANCE,
    source=lambda events, period: events.order_items(period),
    repeat_key=summaries.LINE_KEY,
    build=summaries.category_performance,
    control="revenue",
)
FUNNEL = SummarySpec(
    model.FUNNEL_METRICS,
    summaries.FUNNEL_METRICS,
    source=lambda events, period: events.activity(period),
    repeat_key=summaries.EVENT_KEY,
    build=summaries.funnel_metrics,
    control="event_count",
)
SUMMARIES = (SALES, CATEGORIES, FUNNEL)


def rebuild_summary(summary: SummarySpec, events: EventTables, lake: Lake) -> DataFrame:
    """Rebuild one summary for all days and return the stored result."""
    table = summary.table(lake)
    table.overwrite(summary.build(summary.source(events, ALL_DAYS)))
    return table.read()


def curate(
    events: EventTables,
    lake: Lake,
    days: Sequence[dt.date],
    warehouse: Warehouse | None = None,
) -> None:
    """Overwrite `days` in all three summaries, and in the warehouse if one is given.

    The warehouse is loaded from the written summaries, so events are aggregated only once.
    """
    if not days:
        return
    period = Period(min(days), max(days))
    date_filter = date_in(days)

    def replace_days(summary: SummarySpec) -> None:
        table = summary.table(lake)
        table.replace(
            summary.build(summary.source(events, period).filter(date_filter)), days
        )
        if warehouse:
            replace_summary_days(
                warehouse, summary.warehouse_table, table.read(date_filter), days
            )

    if warehouse:
        warehouse.create(model.SUMMARY_TABLES)
    run_concurrently(
        lake.spark, *(partial(replace_days, summary) for summary in SUMMARIES)
    )


def run_daily(
    events: EventTables, lake: Lake, warehouse: Warehouse, day: dt.date
) -> DataFrame:
    """Curate and load one day, then log, store and return one audit row per summary.

    Each row holds the counts of source rows, null event IDs, duplicates and summary rows loaded
    into the warehouse, along with the summary's control total.
    """
    period = Period.single(day)
    curate(events, lake, [day], warehouse)
    loaded_sales_df = warehouse.read(model.DAILY_SALES).filter(period.contains())
    constraints.log_violation_totals(
        constraints.summary_violations(loaded_sales_df, model.DAILY_SALES)
    )

    def compute_audit_metrics(summary: SummarySpec) -> DataFrame:
        loaded_df = warehouse.table(summary.warehouse_table).read(period.contains())
        metric_dfs = [
            count_duplicates(summary.source(events, period), summary.repeat_key),
            summary.table(lake).read(period.contains()).select(summary.control),
            loaded_df.select(F.lit(1).alias("loaded")),
        ]
        return union_all(metric_dfs).agg(
            F.sum("total").alias("rows_read"),
            F.sum("null_event_id").alias("null_event_ids"),
            F.sum("duplicates").alias("duplicates"),
            F.count("loaded").alias("rows_loaded"),
            money.total(summary.control).alias("control_total"),
        )

    report_df = union_labelled(
        "table_name",
        {summary.name: compute_audit_metrics(summary) for summary in SUMMARIES},
    )
    report_df = report_df.fillna(0).withColumn("date", F.lit(day))
    audit_table = lake.table(
        "audit", "daily_runs", report_df.schema, partition_by=["date"]
    )
    audit_table.replace(report_df)
    audit_df = audit_table.read(period.contains()).drop("date")
    for row in audit_df.collect():
        log.info("Curated %s: %s", day, row.asDict())
    return audit_df


def export_day(
    lake: Lake, day: dt.date, schema: str, target: SqlTarget | None
) -> DataFrame:
    """Replace a curated day in an external SQL warehouse, or do a dry run if `target` is None."""
    loads = [
        DayLoad(
            summary.warehouse_table,
            summary.table(lake).read_partitions([day]),
            day,
            schema,
        )
        for summary in SUMMARIES
    ]
    return load_day(loads, target)


def backfill(
    events: EventTables,
    lake: Lake,
    period: Period = ALL_DAYS,
    warehouse: Warehouse | None = None,
    name: str = "backfill",
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Curate every day in `period` that has events, and return summary statistics per day.

    Completed days are recorded under the backfill's `name`. Rerunning with the same name resumes
    with the remaining days; a new name starts over.
    """
    progress_table = lake.table("audit", name, build_schema(date=DATE))
    completed_days = set(collect_distinct_days(progress_table.read()))
    pending_days = [
        day
        for day in collect_distinct_days(event_dates(events, period))
        if day not in completed_days
    ]
    for days in itertools.batched(pending_days, days_per_step):
        curate(events, lake, days, warehouse)
        progress_table.append(create_dates_df(lake.spark, days))
        log.info("%s: finished %s to %s", name, days[0], days[-1])
    return _summary_stats_by_day(lake, progress_table.read()).filter(period.contains())


def restate_sales(
    landed: EventTables, late_purchases_df: DataFrame, lake: Lake
) -> list[dt.date]:
    """Merge late-arriving purchases into the sales summary and return the rebuilt days.

    Only those days are read and written. A landed event takes precedence over a late duplicate.
    `late_purchases_df` must contain every purchase for those days that is missing from `landed`.
    """
    days = collect_distinct_days(late_purchases_df)
    if days:
        existing_df = landed.purchases(Period(days[0], days[-1])).filter(date_in(days))
        purchases_df = existing_df.withColumn("is_late", F.lit(False)).unionByName(
            late_purchases_df.withColumn("is_late", F.lit(True))
        )
        SALES.table(lake).replace(
            summaries.daily_sales(purchases_df, ["is_late", *LOG_ORDER]), days
        )
    return days


def daily_totals(lake: Lake) -> DataFrame:
    """Return the orders, order revenue, line-item revenue and funnel events per curated day."""
    return (
        union_all(summary.table(lake).read() for summary in SUMMARIES)
        .groupBy("date")
        .agg(
            F.sum("orders").alias("orders"),
            money.total(SALES.control).alias("gross_revenue"),
            money.total(CATEGORIES.control).alias("line_revenue"),
            F.sum(FUNNEL.control).alias("funnel_events"),
        )
    )


def _summary_stats_by_day(lake: Lake, days: DataFrame) -> DataFrame:
    summary_dfs = {summary.name: summary.table(lake).read() for summary in SUMMARIES}

    def count_rows(summary: SummarySpec) -> Column:
        return F.count_if(F.col("summary") == summary.name)

    return (
        union_all([days, union_labelled("summary", summary_dfs)])
        .groupBy("date")
        .agg(
            count_rows(SALES).alias("sales_rows"),
            count_rows(CATEGORIES).alias("category_rows"),
            count_rows(FUNNEL).alias("funnel_rows"),
            money.total(SALES.control).alias("gross_revenue"),
            money.total(CATEGORIES.control).alias("line_revenue"),
        )
        .fillna(0)
    )
