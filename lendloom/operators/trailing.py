"""Trailing calendar-month windows for features built from monthly partial aggregates."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from lendloom.functions import ColumnLike, as_column
from lendloom.functions.dates import (
    start_of_day,
    month_end,
    to_month_index,
    calendar_month_diff,
)

# The features for this many input rows use a few hundred megabytes during the sort before writing.
ROWS_PER_TASK = 200_000


class TrailingWindows:
    """Trailing windows ending at the month-end of each date in ``months``, one per length (in months)."""

    def __init__(self, months: Iterable[date], lengths: Sequence[int]):
        self.ends = sorted(set(map(month_end, months)))
        if not self.ends:
            raise ValueError("Name at least one month")
        self.lengths = lengths
        self.first_day = month_end(self.ends[0], -max(lengths)) + timedelta(days=1)

    def months_behind(self, end: date) -> list[date]:
        """Return the first day of each month in the longest window ending at ``end``."""
        return [
            month_end(end, -offset).replace(day=1)
            for offset in range(max(self.lengths))
        ]

    def cover_day(self, day: str) -> Column:
        """Return a date filter from the earliest window start to the latest end that supports predicate pushdown."""
        return col(day).between(self.first_day, self.ends[-1])

    def cover_time(self, time_col: str) -> Column:
        return (col(time_col) >= start_of_day(self.first_day)) & (
            col(time_col) < start_of_day(self.ends[-1] + timedelta(days=1))
        )

    def spread(self, rows: DataFrame, day: str) -> DataFrame:
        """Explode each row into one row per window containing its date, adding ``feature_date`` and ``window_months``.

        Each month's windows are looked up in a literal array, which avoids generating rows only to filter them out.
        """
        windows_by_month = []
        for month_index in range(
            to_month_index(self.first_day), to_month_index(self.ends[-1]) + 1
        ):
            windows = [
                f"named_struct('feature_date', DATE '{end}', 'window_months', {length})"
                for end in self.ends
                for length in self.lengths
                if 0 <= to_month_index(end) - month_index < length
            ]
            windows_by_month.append(f"array({', '.join(windows)})")
        matching_windows = get(
            expr(f"array({', '.join(windows_by_month)})"),
            calendar_month_diff(lit(self.first_day), day),
        )
        return rows.select("*", inline(matching_windows))

    def cut(self, history_df: DataFrame) -> DataFrame:
        """Explode each row into one row per non-empty window, with the matching ``history`` entries in ``held``.

        A window spans ``window_months`` from ``window_start`` through ``feature_date``. Its features can be computed
        from that single row, so unlike ``spread`` this needs no group-by after the explode.
        """
        bounds = [
            f"named_struct('feature_date', DATE '{end}', 'window_months', {length}, "
            f"'window_start', DATE '{month_end(end, -length) + timedelta(days=1)}')"
            for end in self.ends
            for length in self.lengths
        ]

        def with_entries(window: Column) -> Column:
            start = window["window_start"]
            end = window["feature_date"]
            entries = F.filter(
                "history", lambda entry: entry["day"].between(start, end)
            ).alias("held")
            months = window["window_months"].alias("window_months")
            return struct(
                end.alias("feature_date"), months, start.alias("window_start"), entries
            )

        windows = transform(expr(f"array({', '.join(bounds)})"), with_entries)
        return (
            history_df.select("*", inline(windows))
            .drop("history")
            .filter(size("held") > 0)
        )


def estimate_history_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for the histories built from these input rows. Triggers a count.

    Adaptive query execution sizes tasks by input bytes and cannot account for the explode into many windows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return parallelism * max(1, math.ceil(rows.count() / ROWS_PER_TASK / parallelism))


def collect_history(day: ColumnLike, *fields: ColumnLike) -> Column:
    """Aggregate a group's monthly results into an array of structs with ``day`` and ``fields``, oldest first."""
    return sort_array(collect_list(struct(as_column(day).alias("day"), *fields)))


def in_window(day: Column) -> Column:
    """Check whether ``day`` is within the window of a ``TrailingWindows.cut`` row. Null if ``day`` is null."""
    return day.between(col("window_start"), col("feature_date"))


def array_sum(values: ColumnLike, kind: str = "bigint") -> Column:
    """Sum an array as the data type ``kind``. The array must not contain nulls."""
    return aggregate(values, lit(0).cast(kind), lambda acc, x: (acc + x).cast(kind))
