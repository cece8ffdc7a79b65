"""Select the top rows per key without shuffling all of a key's rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from lendloom.functions import ColumnLike
from lendloom.operators.joins import lookup_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each map task emits
    at most ``n`` rows per key, regardless of skew.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def max_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the distinct rows tied for each key's maximum ``order_by``, compared lexicographically with nulls lowest.

    A rank window would send an unbounded number of ties to a single task. Instead the maximum is aggregated
    and joined back only for keys with more than one ``order_by`` value. Rows with a null key are dropped.
    """
    candidates_df = (
        df.dropna(subset=list(keys)).distinct().withColumn("_merit", struct(*order_by))
    )
    multi_value_keys_df = (
        candidates_df.groupBy(*keys)
        .agg(F.max("_merit").alias("_best"), F.min("_merit").alias("_worst"))
        .filter(col("_worst") < col("_best"))
    )
    return lookup_join(
        candidates_df,
        multi_value_keys_df,
        keys,
        "left_anti",
        where=col("_merit") < col("_best"),
    ).drop("_merit")


def get_latest_snapshot(
    snapshots_df: DataFrame, date_col: str = "business_date"
) -> DataFrame:
    """Return the rows for the latest date. Spark prunes partitions once the scalar subquery has run."""
    return snapshots_df.filter(
        col(date_col) == snapshots_df.agg(F.max(date_col)).scalar()
    )
