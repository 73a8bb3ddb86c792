"""Event-time helpers. Dates and hours are in UTC regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName, as_column

_LOCAL_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_WITH_OFFSET = _LOCAL_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"
_WITHOUT_OFFSET = _LOCAL_TIME + r"\z"

MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is checked first because a plain cast also accepts "2025" or a time without a date.
    The common `+00:00` offset is normalised to `Z`, which halves the time the cast takes.
    """
    text = as_column(text)
    return (
        F.when(text.rlike(_WITH_OFFSET), F.replace(text, F.lit("+00:00"), F.lit("Z")))
        .when(text.rlike(_WITHOUT_OFFSET), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def time_bucket(timestamp: ColumnOrName, width: dt.timedelta) -> Column:
    """Return the timestamp's epoch-aligned bucket index. `width` must be in whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def shift_timestamp(timestamp: ColumnOrName, delta: dt.timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + delta // dt.timedelta(microseconds=1)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def duration_micros(duration: str) -> Column:
    """Convert a Spark window duration string, such as "5 minutes", to microseconds."""
    seconds = (
        F.expr(f"INTERVAL '{duration}'").cast("interval second").cast("decimal(20,6)")
    )
    return (seconds * 10**6).cast("long")


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to the YYYYMMDD integer key of the date dimension."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
