"""Data quality checks. ``require_*`` functions fail a job before it publishes invalid data; the others only report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import assert_true, col, count, count_if, isnull, xxhash64

from lendloom.functions.measures import rounded_percent


class DataQualityError(ValueError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


class RowCounter:
    """Counts rows, optionally only those matching ``where``, during a write to avoid a separate count job.

    Write the ``rows`` attribute without further transformations before reading the count. Spark then collects
    the metric once per successful task, so retries do not inflate it.
    """

    def __init__(self, rows: DataFrame, where: Column | None = None):
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation,
            (count("*") if where is None else count_if(where)).alias("n"),
        )

    @property
    def value(self) -> int:
        return self._observation.get["n"]

    def require(self, expected_count: int, step_name: str) -> None:
        if self.value != expected_count:
            raise DataQualityError(
                f"{step_name} gave {self.value} rows instead of {expected_count}"
            )


def row_hash(rows: DataFrame) -> Column:
    """Return a hash of all columns. Spark's hash functions skip nulls, so each column's null flag is hashed too."""
    return xxhash64(*rows.columns, *map(isnull, rows.columns))


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def compute_field_completeness(
    rows: DataFrame, group_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and percentage per group and field in a single pass."""
    return (
        rows.groupBy(*group_cols)
        .agg(
            count("*").alias("total_records"),
            *[count(field).alias(field) for field in fields],
        )
        .unpivot(
            [*group_cols, "total_records"],
            list(fields),
            "field_name",
            "non_null_records",
        )
        .select(*group_cols, "field_name", "total_records", "non_null_records")
        .withColumn(
            "completeness_pct", rounded_percent("non_null_records", "total_records")
        )
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    duplicate = duplicate_keys(rows, keys).first()
    if duplicate is not None:
        raise DataQualityError(
            f"More than one row per {', '.join(keys)}, for example {duplicate.asDict()}"
        )


def require_all_rows(rows: DataFrame, condition: Column, message: str) -> DataFrame:
    """Return the rows with a lazy assertion that fails the query if any row does not satisfy ``condition``."""
    return rows.filter(assert_true(condition, message).isNull())
