"""Sort keys for aggregates such as ``min_by``, which only support ascending order with nulls first."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

from lendloom.functions import ColumnLike, as_column


def descending_time_key(date_or_ts: ColumnLike) -> Column:
    """Build a sort key that puts the latest date or timestamp first."""
    return lit("1970-01-01").cast("timestamp_ntz") - as_column(date_or_ts).cast(
        "timestamp_ntz"
    )


def nulls_last_key(*keys: ColumnLike) -> Column:
    """Build a composite sort key that orders by each of ``keys`` ascending, with nulls last."""
    columns = [as_column(key) for key in keys]
    return struct(*[field for column in columns for field in (column.isNull(), column)])
