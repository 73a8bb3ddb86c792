"""UTC date and hour ranges for reports and daily jobs."""

import calendar
import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.clock import HOUR, time_bucket
from retailflow.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. A bound of `None` is open-ended."""

    first: dt.date | None = None
    last: dt.date | None = None

    @classmethod
    def single(cls, day: dt.date) -> Self:
        return cls(day, day)

    @classmethod
    def trailing(cls, today: dt.date, days: int) -> Self:
        """Return a period starting `days` days before `today`. Future dates are included."""
        return cls(first=today - dt.timedelta(days=days))

    @classmethod
    def month_of(cls, day: dt.date) -> Self:
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def month_before(cls, day: dt.date) -> Self:
        return cls.month_of(day.replace(day=1) - dt.timedelta(days=1))

    def contains(self, column: ColumnOrName = "date") -> Column:
        """Build a date range predicate that supports partition pruning. Null dates never match."""
        date_col = as_column(column)
        condition = date_col.isNotNull()
        if self.first:
            condition &= date_col >= F.expr(_date_literal(self.first))
        if self.last:
            condition &= date_col <= F.expr(_date_literal(self.last))
        return condition


ALL_DAYS = Period()


def collect_distinct_days(df: DataFrame, day: Column | str = "date") -> list[dt.date]:
    """Collect sorted distinct dates in the years 1 to 9999, a range that bounds the result size."""
    days = (
        df.select(day).toDF("date").filter(Period(dt.date.min, dt.date.max).contains())
    )
    return sorted(value for (value,) in days.distinct().collect())


def create_dates_df(spark: SparkSession, days: Collection[dt.date]) -> DataFrame:
    date_array = F.lit([day.isoformat() for day in days]).cast("array<date>")
    return spark.tvf.explode(date_array).toDF("date")


def collect_epoch_hours(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> list[int]:
    """Collect the sorted epoch hours that overlap any row's interval from `start` to `end`."""
    spans = df.select(time_bucket(start, HOUR), time_bucket(end, HOUR)).toDF(
        "first", "last"
    )
    hours = spans.distinct().select(F.explode(F.sequence("first", "last")))
    return sorted(hour for (hour,) in hours.distinct().collect())


def date_in(days: Collection[dt.date]) -> Column:
    """Build a predicate that checks whether `date` is in `days`. Supports partition pruning."""
    return (
        F.expr(f"date IN ({', '.join(map(_date_literal, days))})")
        if days
        else F.lit(False)
    )


def _date_literal(day: dt.date) -> str:
    # PySpark cannot pass dates before year 1000 to the JVM, and unset clocks report year 1.
    return f"DATE '{day.isoformat()}'"
