"""Exact running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_below`` (the sum of the group's preceding rows) and ``<measure>_total`` (the group total).

    ``df`` must have one row per group and ``order_col`` value, and measures must not be null. A window over
    the group would sort it in a single task. Instead the rows are range-partitioned, and each partition
    computes a local running total, offset by the total of the preceding partitions. Range boundaries are
    sampled, so the partitioned rows are materialised: both consumers, and any retried task, must see the same ones.
    """
    partitioned_df = materialise(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_cols, "_range"]

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *keys,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_below")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sums = {
        f"{name}_below": zeroifnull(f"{name}_below")
        + F.sum(name).over(running_window)
        - col(name)
        for name in measures
    }
    return (
        lookup_join(partitioned_df, offsets_df, keys, "inner", match_nulls=True)
        .withColumns(preceding_sums)
        .drop("_range")
    )
