"""Reshaping helpers: literal tables, unions, single-pass breakdowns, and collapsing and expanding duplicates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

DUPLICATE_COUNT_COLUMN = "_copies"
COPIES_PER_CHUNK = 100_000


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. A record maps column names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literals without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(explode_records(records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def move_column_first(df: DataFrame, column: str) -> DataFrame:
    """Reorder the columns so that ``column`` comes first."""
    return df.select(column, *[name for name in df.columns if name != column])


def explode_breakdowns(
    df: DataFrame, breakdowns: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Explode each row into one row per breakdown (named in ``cut``), so a single aggregation computes them all."""
    return df.select(
        "*",
        explode_records(
            {"cut": name, value_col: label} for name, label in breakdowns.items()
        ),
    )


def fill_missing_dates(
    df: DataFrame, date_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls for each missing date between the first and last dates.

    ``df`` must have at most one row per date, or per date and combination of the ``within`` columns.
    """
    next_date = lead(date_col).over(Window.partitionBy(*within).orderBy(date_col))
    is_original = col("_day") == col(date_col)
    value_cols = [
        when(is_original, col(name)).alias(name)
        for name in df.columns
        if name not in (date_col, *within)
    ]
    return (
        df.withColumn("_last", coalesce(date_sub(next_date, 1), col(date_col)))
        .withColumn("_day", explode(sequence(date_col, "_last")))
        .select(*within, col("_day").alias(date_col), *value_cols)
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and store their count in ``DUPLICATE_COUNT_COLUMN``, so later joins process each only once."""
    return df.groupBy(*df.columns).agg(count("*").alias(DUPLICATE_COUNT_COLUMN))


def sort_and_expand(
    collapsed_df: DataFrame,
    order_by: Sequence[str],
    copies_per_chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Reverse ``collapse_duplicates`` and sort the result globally. A null count is treated as 1.

    Duplicates are shuffled as numbered chunks, and the remaining columns break ties, so neither a heavily
    duplicated row nor a skewed sort key ends up in a single task. Unlike random salting, this is safe to retry.
    """
    columns = [
        column for column in collapsed_df.columns if column != DUPLICATE_COUNT_COLUMN
    ]
    tiebreakers = [column for column in columns if column not in order_by]
    num_copies = coalesce(DUPLICATE_COUNT_COLUMN, lit(1))
    offset = col("_done")
    chunks_df = collapsed_df.withColumn(
        "_done", explode(sequence(lit(0), num_copies - 1, lit(copies_per_chunk)))
    )
    copy_index = explode(
        sequence(offset + 1, least(num_copies, offset + copies_per_chunk))
    )
    return (
        chunks_df.orderBy(*order_by, *tiebreakers, offset)
        .withColumn("_copy", copy_index)
        .select(*columns)
    )
