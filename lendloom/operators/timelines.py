"""Point-in-time (as-of) joins.

A range join would pair every row of a key with its entire history and then rank the pairs. Instead the
history is first reduced to one row per key and day or month, so the data a task holds for a key is bounded
by the number of dates rather than the key's row count, and the final join is many-to-one.

``as_of_join`` handles daily histories of any length. The other joins attach a short history, such as one
entry per month, as a sorted array, so any matching rule can be applied without another shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    last,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from lendloom.functions import ColumnLike, evaluate_once
from lendloom.operators.joins import lookup_join
from lendloom.operators.ranking import first_per_key

TIMELINE_COLUMN = "_timeline"


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Add the latest value of each aggregation on or before the row's ``date_col``, which both sides must have.

    Each aggregation is computed over the history rows of one key and date. Dates on which it is null are skipped.
    """
    query_dates_df = df.select(*keys, date_col, lit(True).alias("_asked"))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_df = (
        history_df.unionByName(query_dates_df, allowMissingColumns=True)
        .dropna(subset=[*keys, date_col])
        .groupBy(*keys, date_col)
        .agg(
            F.max("_asked").alias("_asked"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in aggregations
            }
        )
        .filter("_asked")
    )
    return lookup_join(df, as_of_df.drop("_asked"), [*keys, date_col])


def with_timeline(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    prefer: Sequence[ColumnLike],
    shuffle_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``TIMELINE_COLUMN``: the key's history as an array sorted by ``period_col``, or null if it has none.

    ``period_col`` is a date column with few values per key. History rows are deduplicated per key and period,
    keeping the first in ``prefer`` order. ``shuffle_by`` is passed to ``lookup_join``.
    """
    value_cols = [
        column for column in history_df.columns if column not in (*keys, period_col)
    ]
    timelines_df = (
        first_per_key(history_df, [*keys, period_col], prefer)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(period_col, *value_cols))).alias(
                TIMELINE_COLUMN
            )
        )
    )
    return lookup_join(df, timelines_df, keys, shuffle_by=shuffle_by)


def find_earliest_entry(predicate: Callable[[Column], Column]) -> Column:
    """Return the first timeline entry that matches ``predicate``, or null if none does."""
    return try_element_at(F.filter(TIMELINE_COLUMN, predicate), lit(1))


def find_latest_entry(predicate: Callable[[Column], Column]) -> Column:
    """Return the last timeline entry that matches ``predicate``, or null if none does."""
    return try_element_at(F.filter(TIMELINE_COLUMN, predicate), lit(-1))


def _get_entry_for_month(month: Column) -> Column:
    return get(TIMELINE_COLUMN, array_position(f"{TIMELINE_COLUMN}.month", month) - 1)


def join_earlier_or_same_month(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[ColumnLike],
) -> DataFrame:
    """Join the history row from the latest earlier month (``match_tier`` 1), falling back to the same month (2).

    Both sides must have a ``month`` column holding the first day of the month. Unmatched rows are dropped.
    """
    month = col("month")
    match = coalesce(
        find_latest_entry(lambda entry: entry["month"] < month),
        _get_entry_for_month(month),
    )
    value_cols = [
        f"_match.{column}"
        for column in history_df.columns
        if column not in (*keys, "month")
    ]
    match_tier = when(col("_match.month") < month, 1).otherwise(2)
    return (
        with_timeline(df, history_df, keys, "month", prefer)
        .withColumn("_match", evaluate_once(match))
        .filter(col("_match").isNotNull())
        .select(*df.columns, *value_cols, match_tier.alias("match_tier"))
    )


def join_nearby_months(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    offsets: Sequence[int],
    prefer: Sequence[ColumnLike],
) -> DataFrame:
    """Add each history column, taking the first non-null value across the month ``offsets``.

    Both sides must have a ``month`` column holding the first day of the month. Columns are coalesced independently,
    so they may come from different months. ``matched_offset`` is the first offset that has a history row.
    A single join covers all offsets, and every input row appears exactly once in the output.
    """
    entries = {offset: col(f"_entry_{offset}") for offset in offsets}
    value_cols = [
        coalesce(*[entry[column] for entry in entries.values()]).alias(column)
        for column in history_df.columns
        if column not in (*keys, "month")
    ]
    matched_offset = coalesce(
        *[when(entry.isNotNull(), offset) for offset, entry in entries.items()]
    )
    return (
        with_timeline(df, history_df, keys, "month", prefer)
        .withColumns(
            {
                f"_entry_{offset}": _get_entry_for_month(add_months("month", offset))
                for offset in offsets
            }
        )
        .select(*df.columns, *value_cols, matched_offset.alias("matched_offset"))
    )
