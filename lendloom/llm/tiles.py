"""Split the probe-by-member comparisons of arbitrarily large groups into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lendloom.operators.joins import broadcast_if_small, lookup_join

TILE_KEY_COLUMNS = ["probe_block", "member_block"]


def in_tiles(
    rows: DataFrame, group: Sequence[str], key: str, weight: Column, capacity: int
) -> DataFrame:
    """Add ``TILE_KEY_COLUMNS``, replicating rows so that each probe-member pair in a group shares exactly one tile.

    The ``is_probe`` column identifies the side. Each side is hashed by ``key`` into blocks with a total ``weight``
    of about ``capacity``, and a tile pairs one block from each side. Most groups fit in a single tile. If that would
    leave most shuffle partitions idle, the block size is reduced towards the average weight per partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_partition = (rows.agg(F.sum(weight)).first()[0] or 0) / num_partitions
    block_weight = min(capacity, max(weight_per_partition, capacity / 16))

    def count_blocks(is_on_side: Column) -> Column:
        required_blocks = ceil(
            F.sum(when(is_on_side, weight).otherwise(0)) / block_weight
        )
        return greatest(least(required_blocks, count_if(is_on_side)), lit(1))

    is_probe = col("is_probe")
    block_counts = rows.groupBy(*group).agg(
        count_blocks(is_probe).alias("probe_blocks"),
        count_blocks(~is_probe).alias("member_blocks"),
    )
    large_groups = broadcast_if_small(
        block_counts.filter(col("probe_blocks") * col("member_blocks") > 1)
    )

    def by_side(probe_col: str, member_col: str) -> Column:
        return when(is_probe, col(probe_col)).otherwise(col(member_col))

    own_block = pmod(
        xxhash64(key), coalesce(by_side("probe_blocks", "member_blocks"), lit(1))
    )
    opposite_blocks = sequence(
        lit(0), coalesce(by_side("member_blocks", "probe_blocks"), lit(1)) - 1
    )
    replicated = lookup_join(rows, large_groups, group).select(
        *rows.columns, own_block.alias("own"), explode(opposite_blocks).alias("facing")
    )
    return replicated.select(
        *rows.columns,
        by_side("own", "facing").alias("probe_block"),
        by_side("facing", "own").alias("member_block")
    )
