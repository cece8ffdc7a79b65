"""Many-to-one joins that tolerate a left side heavily skewed towards one key or null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from lendloom.operators.lineage import materialise

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    shuffle_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits
    skewed partitions of ``df`` across tasks. Skew splitting only applies when both sides come directly from a
    shuffle. A table just aggregated by the join keys does not: Spark reuses its partitioning, and the hot key
    ends up in a single task. Joining on a computed copy of the keys forces a separate shuffle of the (already
    aggregated) lookup table, which re-enables skew splitting.

    ``where`` is an additional join condition. ``match_nulls`` enables null-safe key comparison.

    ``shuffle_by`` restricts partitioning to the given keys, so consecutive lookups share one shuffle of ``df``.
    The remaining keys are compared pairwise and must have few values per shuffle key, such as a customer's months.
    """

    def build_key_condition(key: str, lookup_key: Column) -> Column:
        if match_nulls:
            return col(key).eqNullSafe(lookup_key)
        # Spark partitions on every equi-join key, but not on range predicates.
        return (
            col(key) == lookup_key
            if key in (shuffle_by or keys)
            else col(key).between(lookup_key, lookup_key)
        )

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    rekeyed_df = lookup_df.withColumns(
        {alias: greatest(key, key) for key, alias in key_aliases.items()}
    ).drop(*keys)
    conditions = [
        build_key_condition(key, col(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return df.join(rekeyed_df, conditions, how).drop(*key_aliases.values())


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its measured size is within ``limit_bytes``.

    Intended for small aggregates of large inputs, whose size Spark would only learn after starting to
    shuffle the other side of the join. A larger table is returned without the hint and uses a shuffle join.
    """
    df = materialise(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= limit_bytes else df


def bloom_prefilter(
    df: DataFrame, key: str, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Drop most rows whose ``key`` is not in the single-column ``keys_df``, without shuffling ``df``.

    Uses a blocked Bloom filter stored as a table of at most ``num_words`` rows, so it can be broadcast regardless of
    the number of keys. There are no false negatives. The false positive rate is under 4% for up to eight keys per
    word and rises gradually beyond that, so an exact join must follow. Both key columns must have the same type.
    """

    def hash_to_word_and_mask(col_name: str) -> tuple[Column, Column]:
        hashed = xxhash64(col_name)
        mask = lit(0).cast("long")
        for shift in (40, 48, 56):
            bit_index = shiftright(hashed, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        return pmod(hashed, lit(num_words)), mask

    (build_key,) = keys_df.columns
    word_index, mask = hash_to_word_and_mask(build_key)
    bloom_df = keys_df.groupBy(word_index.alias("_bloom_word")).agg(
        bit_or(mask).alias("_bloom_bits")
    )
    word_index, mask = hash_to_word_and_mask(key)
    might_contain = [
        word_index == col("_bloom_word"),
        col("_bloom_bits").bitwiseAND(mask) == mask,
    ]
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
