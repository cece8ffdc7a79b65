"""Split a corpus into shards of nearly equal byte size using sample-based range partitioning.

Documents are ordered by text hash, which randomises their order and keeps duplicates adjacent. A size-weighted sample
of the keys gives quantile splitters that divide this order into ranges. Exact range sizes are then computed, and any
oversized range is resampled and split again; a range holding only duplicates of one text is split by id.
Once every range is a small fraction of a shard, consecutive ranges are merged into shards.

Samples, splitters and ranges are all DataFrames, so driver load does not grow with the number of shards or documents.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lpad,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendloom.functions.labels import first_match
from lendloom.llm.expressions import bind_once, text_or_empty
from lendloom.operators.cumulative import with_running_totals
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise
from lendloom.session import get_shuffle_partitions

# A range is split on the first sort key that differs between its rows. The index of that key is its ``level``.
SORT_KEYS = ["text_hash", "id_hash", "row"]

MAX_SPLITTERS = 1023
SAMPLES_PER_SPLITTER = 16
MAX_ROWS_PER_RANGE = 2_000_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    payload: Column,
    *,
    tolerance: float = 0.01,
    seed: int = 0,
    most_rows: int = MAX_ROWS_PER_RANGE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``payload``, ``shard`` and ``slot`` (gapless index within the shard).

    The size is the text's UTF-8 byte length plus one for a separator, so a null or empty text has size 1. A shard
    deviates from its target size by at most the ``tolerance`` or the largest document, whichever is greater; with
    very few or very long documents some shards stay empty. Duplicate texts get adjacent slots. They are split up only
    if together they exceed that margin or ``most_rows``, the maximum number of rows in one window partition.

    The assignment depends on ids, texts and the ``seed``, not on input partitioning. Null ids and duplicate rows
    each get their own slot; input order only breaks ties between rows with the same id and text. Other columns are
    read only by ``payload``. Empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    text = text_or_empty()
    keyed_docs = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        payload.alias("payload"),
        xxhash64(lit(seed), text).alias("text_hash"),
        xxhash64("doc_id").alias("id_hash"),
        monotonically_increasing_id().alias("row"),
        lit("").alias("range"),
    )
    records = materialise(keyed_docs)
    range_stats = _compute_range_stats(records)
    total_size, max_doc_size = range_stats.select("size", "largest").first() or (1, 1)
    margin = max(tolerance * total_size / num_shards, 1)
    max_range_size = when(col("level") == 0, margin).otherwise(
        max(margin, max_doc_size)
    )
    load_factor = greatest(col("size") / max_range_size, col("rows") / most_rows)

    for iteration in count():
        oversized = range_stats.filter(col("level").isNotNull() & (load_factor > 1))
        if oversized.isEmpty():
            return _assign_slots(
                records, _assign_ranges_to_shards(range_stats, num_shards)
            )
        num_parts = least(ceil(4 * load_factor), lit(MAX_SPLITTERS)).alias("parts")
        sample = _weighted_sample(
            records,
            broadcast_if_small(oversized.select("range", "level", num_parts)),
            iteration,
        )
        records = _split_ranges(
            records, broadcast_if_small(_compute_quantile_splitters(sample))
        )
        range_stats = _compute_range_stats(records)


def write_shards(docs: DataFrame, path: str, num_shards: int, **options) -> None:
    """Write full rows to new ``<path>/shard=<n>`` partition directories, with each file sorted by ``slot``.

    ``options`` are passed to ``assign_shards``. Existing ``shard`` or ``slot`` columns are replaced.
    """
    assigned = assign_shards(
        docs, num_shards, struct("*"), **options
    ).sortWithinPartitions("shard", "slot")
    doc_cols = [
        col("payload")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    assigned.select(*doc_cols, "slot", "shard").write.parquet(path, partitionBy="shard")


def _compute_range_stats(records: DataFrame) -> DataFrame:
    level = first_match(
        {level: F.min(key) < F.max(key) for level, key in enumerate(SORT_KEYS)}
    )
    aggregations = [
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
    ]
    return materialise(
        records.groupBy("range").agg(*aggregations, level.alias("level"))
    )


def _current_sort_key() -> Column:
    return get(array(*SORT_KEYS), col("level"))


def _weighted_sample(
    records: DataFrame, oversized_ranges: DataFrame, seed: int
) -> DataFrame:
    """Hash each range into random groups and sample one ``key`` per group with probability proportional to size.

    The key carries the ``weight`` of its whole group (Rao, Hartley and Cochran, 1962). Sampling uses an exponential
    race, which aggregates map-side, so a hot key is shuffled only once per task.
    """
    row_hash = xxhash64(lit(seed), "text_hash", "id_hash", _current_sort_key())
    uniform = (shiftrightunsigned(xxhash64(row_hash), 11) + 1) / float(2**53)
    return (
        lookup_join(records, oversized_ranges, ["range"], "inner")
        .groupBy(
            "range",
            "level",
            "parts",
            pmod(row_hash, col("parts") * SAMPLES_PER_SPLITTER).alias("group"),
        )
        .agg(
            min_by(_current_sort_key(), -log(uniform) / col("size")).alias("key"),
            F.sum("size").alias("weight"),
        )
    )


def _compute_quantile_splitters(sample: DataFrame) -> DataFrame:
    """Return, per range, the sorted first keys of its ``parts`` weighted quantiles in the sample."""
    range_window = Window.partitionBy("range")
    quantile = F.sum("weight").over(range_window.orderBy("key")) / F.sum("weight").over(
        range_window
    )
    return (
        sample.withColumn("part", ceil(quantile * col("parts")))
        .groupBy("range", "level", "part")
        .agg(F.min("key").alias("key"))
        .groupBy("range", "level")
        .agg(sort_array(collect_list("key")).alias("splitters"))
    )


def _split_ranges(records: DataFrame, splitters: DataFrame) -> DataFrame:
    """Split each range that has splitters by appending a suffix to its id that preserves key order.

    A key equal to a splitter gets its own range, so hot keys are isolated immediately and every split makes progress.
    """
    key, bounds = col("key"), col("splitters")
    steps = lit([1 << power for power in reversed(range(MAX_SPLITTERS.bit_length()))])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    insertion_point = aggregate(steps, lit(0), binary_search_step)
    subrange = bind_once(
        insertion_point,
        lambda index: 2 * index - get(bounds, index - 1).eqNullSafe(key).cast("int"),
    )
    suffix = when(bounds.isNotNull(), lpad(F.hex(subrange), 3, "0"))
    return (
        lookup_join(records, splitters, ["range"])
        .withColumn("key", _current_sort_key())
        .withColumn("range", concat_ws("", "range", suffix))
        .select(records.columns)
    )


def _assign_ranges_to_shards(range_stats: DataFrame, num_shards: int) -> DataFrame:
    """Assign each range to the ``shard`` and ``task`` that contain its midpoint, and compute its ``first_slot``."""
    midpoint = (col("size_below") + col("size") / 2) / col("size_total")

    def bucket_index(num_buckets: int) -> Column:
        return least(floor(midpoint * num_buckets), lit(num_buckets - 1)).cast("int")

    first_slot = col("rows_below") - F.min("rows_below").over(
        Window.partitionBy("shard")
    )
    return (
        with_running_totals(
            range_stats.select("range", "size", "rows"), [], "range", ["size", "rows"]
        )
        .withColumns(
            {
                "shard": bucket_index(num_shards),
                "task": bucket_index(get_shuffle_partitions(range_stats.sparkSession)),
            }
        )
        .select("range", "shard", "task", first_slot.alias("first_slot"))
    )


def _assign_slots(records: DataFrame, range_assignments: DataFrame) -> DataFrame:
    """Repartition consecutive ranges by task and number their rows. This is the only shuffle of the payload."""
    row_number = F.row_number().over(
        Window.partitionBy("task", "range").orderBy(*SORT_KEYS)
    )
    return (
        lookup_join(records, broadcast_if_small(range_assignments), ["range"], "inner")
        .repartitionById(get_shuffle_partitions(records.sparkSession), "task")
        .select(
            "doc_id",
            "size",
            "payload",
            "shard",
            (col("first_slot") + row_number - 1).alias("slot"),
        )
    )
