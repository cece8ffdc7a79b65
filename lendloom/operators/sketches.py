"""KLL quantile sketches that can be stored and merged later (Karnin, Lang and Liberty, FOCS 2016).

Quantiles of subsets cannot be combined, but their sketches can, with no additional error. A sketch stays
around 20 KB regardless of how many values it summarises. Sketches are built map-side, before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

# At this size, the normalised rank error is below 0.35% with 99% confidence.
SKETCH_SIZE = 800


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Build a ``sketch`` of ``column`` per key, with its exact count (``values``), ``lowest`` and ``highest``.

    Null and NaN are ignored, so a key with no other values produces no row.
    """
    value = col(column).cast("double")
    return (
        df.filter(value.isNotNull() & ~isnan(value))
        .groupBy(*keys)
        .agg(
            count("*").alias("values"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"),
        )
    )


def merge_quantile_sketches(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by one or more keys and return ``values``, ``lowest``, the named quantiles and ``highest``.

    Quantiles are observed values, not interpolated.
    """
    merged_df = sketches_df.groupBy(*keys).agg(
        F.sum("values").alias("values"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantile_cols = [
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return merged_df.select(*keys, "values", "lowest", *quantile_cols, "highest")
