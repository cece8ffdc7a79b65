"""Column expressions shared by the jobs. All use built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that it is evaluated once per row.

    Spark inlines a column's expression into every filter that references it, so filtering on a parsed column
    would repeat the parse. ``explode`` acts as an optimiser barrier. Filters on other columns are still pushed down.
    """
    return explode(array(expr))
