"""Descriptive statistics for multiple columns in a single pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from lendloom.functions import ColumnLike
from lendloom.operators.reshape import create_literal_df, explode_records

# The relative rank error of the quartiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quartiles(column: ColumnLike) -> Column:
    """Return an array of the three quartiles, estimated with a mergeable sketch. Each is an observed value."""
    return percentile_approx(column, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column: null and non-null counts, min, max, quartiles, mean and standard deviation."""

    def build_summary(name: str) -> Column:
        value = col(name).cast("double")
        quartiles = approx_quartiles(value)
        return struct(
            lit(name).alias("feature_name"),
            count_if(value.isNull()).alias("null_count"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            quartiles[0].alias("p25"),
            quartiles[1].alias("p50"),
            quartiles[2].alias("p75"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_dev"),
        )

    return df.agg(array(*map(build_summary, columns)).alias("summaries")).select(
        inline("summaries")
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over the rows where both are present.

    The correlation is null if either column is constant across those ``observations``.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    values = {name: col(name).cast("double") for name in columns}
    x, y = col("x"), col("y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    observations_df = df.select(
        explode_records(
            {"pair": pair_id, "x": values[a], "y": values[b]}
            for pair_id, (a, b) in enumerate(pairs)
        )
    ).dropna()
    cells = [
        {"pair": pair_id, "feature_a": a, "feature_b": b}
        for pair_id, pair in enumerate(pairs)
        for a, b in sorted({pair, pair[::-1]})
    ]
    correlations_df = observations_df.groupBy("pair").agg(
        count("*").alias("observations"),
        when(has_variance, coefficient).alias("correlation"),
    )
    matrix_df = create_literal_df(df.sparkSession, cells).join(
        correlations_df, "pair", "left"
    )
    return matrix_df.drop("pair").fillna(0, "observations")
