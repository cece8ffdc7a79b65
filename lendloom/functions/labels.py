"""Expressions that map values to the categories, bands and sort labels that reports group by."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when

from lendloom.functions import ColumnLike, as_column


def first_match(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (label, condition), *remaining_rules = rules.items()
    result = when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(default)


def map_to_category(
    value: ColumnLike, categories: Mapping[str, Sequence], default: Any = None
) -> Column:
    """Return the category that contains the value, or ``default`` for null and unmapped values."""
    value = as_column(value)
    return first_match(
        {label: value.isin(*members) for label, members in categories.items()}, default
    )


def band(
    value: ColumnLike, upper_bounds: Mapping[Any, Any], above: Any, missing: Any = None
) -> Column:
    """Return the first band that contains the value. ``upper_bounds`` are inclusive and must be ascending."""
    value = as_column(value)
    band_label = first_match(
        {label: value <= bound for label, bound in upper_bounds.items()}, above
    )
    return when(value.isNull(), missing).otherwise(band_label)


def add_sort_prefix(value: ColumnLike, order: Sequence[str]) -> Column:
    """Prefix the value with its position in ``order``, e.g. '2.CT'. Unlisted values share the next position."""
    value = coalesce(as_column(value), lit("Unknown"))
    position = first_match(
        {position: value == label for position, label in enumerate(order, 1)},
        len(order) + 1,
    )
    return format_string("%d.%s", position, value)
