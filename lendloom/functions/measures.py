"""Ratio and aggregate expressions. Division by zero returns null, and a total over no rows is 0."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    count,
    count_if,
    lit,
    size,
    sort_array,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)

from lendloom.functions import ColumnLike, as_column

MONEY_TYPE = "decimal(38,2)"


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def to_money(amount: ColumnLike) -> Column:
    """Cast an amount to ``MONEY_TYPE``, the type of reported totals, replacing null with 0."""
    return zeroifnull(amount).cast(MONEY_TYPE)


def to_millions(amount: ColumnLike) -> Column:
    return as_column(amount).cast("double") / 1e6


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnLike, whole: ColumnLike) -> Column:
    return safe_divide(as_column(part) * 100, whole)


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int = 2
) -> Column:
    """Divide counts or amounts and round the exact quotient half up to at most two decimal places.

    Decimal division already rounds its result, so double rounding could turn 0.1249999 into 0.13. To avoid this,
    the quotient is first truncated to three decimal places by subtracting the remainder before dividing.
    """
    scaled = as_column(numerator).cast(MONEY_TYPE) * 1000
    divisor = as_column(denominator).cast(MONEY_TYPE)
    thousandths = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, decimals).cast(MONEY_TYPE)


def rounded_percent(part: ColumnLike, whole: ColumnLike) -> Column:
    return rounded_ratio(as_column(part) * 100, whole).cast("double")


def share_pct(value: ColumnLike, *partition_cols: str) -> Column:
    """Return the value as a percentage of its window partition's total. Use only on aggregated rows."""
    return percent(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum the value over the rows that match ``where``."""
    return zeroifnull(F.sum(value if where is None else when(where, as_column(value))))


def sum_money(amount: ColumnLike, where: Column | None = None) -> Column:
    return total(amount, where).cast(MONEY_TYPE)


def mean(value: ColumnLike) -> Column:
    """Compute the mean from an exact sum. Spark's ``avg`` rounds decimals to only a few extra digits of scale."""
    return safe_divide(F.sum(value), count(value))


def any_row_matches(condition: Column) -> Column:
    return count_if(condition) > 0


def concat_distinct_labels(label: ColumnLike, separator: str) -> Column:
    """Concatenate the sorted distinct values of a low-cardinality column, or return null if there are none."""
    labels = sort_array(collect_set(label))
    return when(size(labels) > 0, array_join(labels, separator))
