"""An OLAP cube that stores cell members as bitmaps, so distinct counts stay exact when rolled up to any grain.

Members are assigned dense IDs, and a cell has one row per block of 32,768 IDs in which it has members. Row and
aggregate sizes are therefore independent of cell cardinality. Blocks are disjoint: bitmaps are merged within a
block, and only their counts are summed across blocks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    bool_or,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lendloom.operators.lineage import materialise
from lendloom.session import get_shuffle_partitions

BLOCK_COLUMN = "member_block"
GRAND_TOTAL_GRAIN = "all"

# Slightly under two blocks, because range partitioning is sample-based and partition sizes vary.
MEMBERS_PER_TASK = 60_000


@dataclass(frozen=True)
class BitmapCube:
    """A cube definition: its ``dimensions``, distinct-count bitmap columns (``sets``) and additive ``sums``."""

    dimensions: Sequence[str]
    sets: Sequence[str]
    sums: Sequence[str]

    def build(
        self, rows: DataFrame, member_col: str, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Build the cube cells. ``measures`` maps each set to its membership condition and each sum to its value.

        Null members are excluded from all sets. Member IDs are specific to a build, so cells from different
        builds must not be combined.
        """
        memberships_df = rows.groupBy(*self.dimensions, member_col).agg(
            *[bool_or(measures[name]).alias(name) for name in self.sets],
            *[F.sum(measures[name]).alias(name) for name in self.sums],
        )
        member_id = col("_number")
        position = bitmap_bit_position(member_id)
        return (
            self._numbers(memberships_df, member_col)
            .groupBy(
                *self.dimensions, bitmap_bucket_number(member_id).alias(BLOCK_COLUMN)
            )
            .agg(
                *[
                    _null_if_empty(
                        bitmap_construct_agg(when(col(name), position)), name
                    )
                    for name in self.sets
                ],
                *self._totals(),
            )
        )

    def at_grain(self, cells_df: DataFrame, grain: Sequence[str]) -> DataFrame:
        """Return distinct counts and sums for the dimensions in ``grain``. The cells may be filtered beforehand."""
        return self._counted(self._merged(cells_df, grain), grain)

    def at_every_grain(self, cells_df: DataFrame) -> DataFrame:
        """Return distinct counts and sums for every subset of the dimensions.

        The ``grain`` column lists the dimensions a row is grouped by; the other dimensions are null.

        ``DataFrame.cube`` would copy each bitmap once per subset. Instead, dimensions are rolled up one at a time
        from the previously merged result, and no bitmaps are shuffled after the first.
        """
        first_dim, *other_dims = self.dimensions
        keys = ["grain", *self.dimensions]
        cells_df = _expand_grouping_sets(
            cells_df.withColumn("grain", lit(None).cast("string")), first_dim
        )
        # Bitmaps compress so well that AQE would coalesce them into a single partition.
        # There are only a few large groups, so extra partitions reduce the chance of two hashing to the same one.
        cells_df = self._merged(
            cells_df.repartition(
                4 * get_shuffle_partitions(cells_df.sparkSession),
                BLOCK_COLUMN,
                first_dim,
            ),
            keys,
        )
        for dimension in other_dims:
            cells_df = self._merged(_expand_grouping_sets(cells_df, dimension), keys)
        return self._counted(cells_df, keys).fillna(GRAND_TOTAL_GRAIN, "grain")

    def _numbers(self, memberships_df: DataFrame, member_col: str) -> DataFrame:
        """Assign each member an ID (``_number``), ordered by its first cell, and return the memberships with it.

        This ordering clusters a cell's members into few blocks. Each member is shuffled with its memberships (at
        most one per cell), which avoids a join and lets a single task build each bitmap. IDs in each partition
        start at a block boundary, and the sort order has no ties, so task retries are deterministic.
        """
        cells = collect_list(struct(*self.dimensions, *self.sets, *self.sums))
        members_df = materialise(
            memberships_df.groupBy(member_col).agg(sort_array(cells).alias("_cells"))
        )
        sort_cols = [*[col("_cells")[0][name] for name in self.dimensions], member_col]
        num_partitions = max(1, math.ceil(members_df.count() / MEMBERS_PER_TASK))
        return (
            members_df.repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("_number", monotonically_increasing_id() + 1)
            .select(
                when(col(member_col).isNotNull(), col("_number")).alias("_number"),
                inline("_cells"),
            )
        )

    def _merged(self, cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        bitmap_unions = [
            _null_if_empty(bitmap_or_agg(name), name) for name in self.sets
        ]
        return cells_df.groupBy(*keys, BLOCK_COLUMN).agg(
            *bitmap_unions, *self._totals()
        )

    def _counted(self, merged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        distinct_counts = [
            zeroifnull(F.sum(bitmap_count(name))).alias(name) for name in self.sets
        ]
        return merged_df.groupBy(*keys).agg(*distinct_counts, *self._totals())

    def _totals(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self.sums]


def _null_if_empty(bitmap: Column, name: str) -> Column:
    """Replace an empty bitmap with null, because it takes as much space as a full one."""
    return when(bitmap_count(bitmap) > 0, bitmap).alias(name)


def _expand_grouping_sets(cells_df: DataFrame, dimension: str) -> DataFrame:
    """Emit each cell twice: once with the dimension appended to ``grain``, and once with the dimension set to null."""
    keep_dimension = col("_keep")
    grain = when(keep_dimension, concat_ws(",", "grain", lit(dimension))).otherwise(
        col("grain")
    )
    expanded_df = cells_df.withColumn("_keep", explode(lit([True, False])))
    return expanded_df.withColumns(
        {"grain": grain, dimension: when(keep_dimension, col(dimension))}
    ).drop("_keep")
