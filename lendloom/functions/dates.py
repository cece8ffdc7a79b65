"""Date helpers. A ``date_or_ts`` is a date or a ``timestamp_ntz``; results never depend on the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_sub,
    last_day,
    lit,
    split_part,
    trunc,
    weekday,
)

from lendloom.functions import ColumnLike, as_column


def as_date(date_or_ts: ColumnLike) -> Column:
    return as_column(date_or_ts).cast("date")


def month_start(date_or_ts: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_date(date_or_ts), "month")


def format_year_month(date_or_ts: ColumnLike) -> Column:
    return date_format(as_date(date_or_ts), "yyyy-MM")


def previous_month_end(date_or_ts: ColumnLike) -> Column:
    return date_sub(month_start(date_or_ts), 1)


def month_end(day: date, months_later: int = 0) -> date:
    """Return the last day of the month that is ``months_later`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month + months_later, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def to_month_index(day: date) -> int:
    """Convert a Python date to an index that increases by one each calendar month."""
    return day.year * 12 + day.month


def calendar_year_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the year boundaries between start and end: 31 December to 1 January counts as one."""
    return F.year(end) - F.year(start)


def calendar_month_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the month boundaries between start and end: 31 January to 1 February counts as one."""
    return calendar_year_diff(start, end) * 12 + F.month(end) - F.month(start)


def same_month(first: ColumnLike, second: ColumnLike) -> Column:
    return month_start(first) == month_start(second)


def is_month_end(day: ColumnLike) -> Column:
    return as_column(day) == last_day(day)


def is_report_date(day: ColumnLike, as_of: date) -> Column:
    """Match the as-of date or an earlier month-end. The upper bound is a separate predicate to allow pushdown."""
    day = as_column(day)
    return (day <= as_of) & ((day == as_of) | is_month_end(day))


def is_in_dates(day: ColumnLike, days: Collection[date | None]) -> Column:
    """Check whether a date is in ``days``. A ``None`` in ``days`` matches null."""
    is_listed = as_column(day).isin(sorted(filter(None, days)))
    return is_listed | as_column(day).isNull() if None in days else is_listed


def is_weekend(date_or_ts: ColumnLike) -> Column:
    return weekday(date_or_ts) >= 5


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a literal, so that comparisons with a timestamp column can be pushed down."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch, with microsecond precision."""
    return (as_column(timestamp) - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")


def format_time_of_day(timestamp: ColumnLike) -> Column:
    """Format the time of day as HH:mm:ss, without time zone conversion."""
    return split_part(as_column(timestamp).cast("string"), lit(" "), lit(2)).substr(
        1, 8
    )
