"""Incremental exact deduplication of an append-only table, with the index stored as streaming state.

A file stream maintains one RocksDB entry per digest, with no watermark so that state never expires. Each entry holds
the row to keep, the occurrence count, and the file and row index of the first occurrence (the original).
Texts are not stored in the state. Each new digest match is compared byte for byte with the original, so a hash
collision cannot merge different documents. Results are persisted, so later calls do not reprocess existing rows.
"""

from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from lendloom.llm.expressions import text_or_empty
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import union_all
from lendloom.sources.files import Folder, create_scratch_folder
from lendloom.sources.store import TableStore

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state partitions on an executor share one memory budget.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition preallocates megabytes of disk regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
INHERITED_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)

DEDUP_RESULTS_DIR = "verdicts"

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def deduplicate_incrementally(
    spark: SparkSession,
    path: str,
    checkpoint: str | None = None,
    *,
    digest: DigestFunction = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Index new files in the Parquet table at ``path`` and return the deduplication result for every row.

    Returns one row per document: ``doc_id``, ``digest``, ``locator`` (file and row index), ``keep_id``, ``group_size``
    and ``kept``. Among identical texts, the row with the largest ``doc_id`` is kept, so a later batch can replace a
    group's kept row. A later call with the same ``checkpoint`` reads only new files and the files containing the
    originals of the digests they match. Files must be immutable once written. Without a checkpoint, the index
    lasts for the lifetime of the application.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids rank lowest.
    Rows with the same text and id all count towards the group size, and the last by locator is kept. Other
    columns are not read. Empty input returns an empty result.
    """
    # List files before running the stream, so all of these rows are indexed even if more files arrive meanwhile.
    source_df = spark.read.parquet(path).select("doc_id", "text")
    checkpoint = checkpoint or create_scratch_folder(spark)
    _index_new_files(spark, path, source_df.schema, checkpoint, digest, files_per_batch)
    duplicate_digests_df = materialise(
        read_index(spark, checkpoint).filter(col("seen") > 1)
    )

    def read_files(files: Iterable[str]) -> DataFrame:
        return _with_digest_and_locator(
            spark.read.schema(source_df.schema).parquet(*map(unquote, files)), digest
        )

    store = TableStore(spark, checkpoint)
    processed_files = {
        file
        for version in store.history(DEDUP_RESULTS_DIR)
        for file in version.notes["files"]
    }
    if new_files := sorted(set(source_df.inputFiles()) - processed_files):
        results_df = _compare_with_originals(
            read_files(new_files), duplicate_digests_df, read_files
        )
        store.publish(
            DEDUP_RESULTS_DIR, results_df, notes={"files": new_files}, changes_only=True
        )

    return _resolve_duplicate_groups(
        spark.read.parquet(
            *[version.path for version in store.history(DEDUP_RESULTS_DIR)]
        ),
        duplicate_digests_df,
    ).select(
        "row.doc_id",
        "digest",
        "row.locator",
        col("keeper.doc_id").alias("keep_id"),
        col("seen").alias("group_size"),
        (col("row.locator") == col("keeper.locator")).alias("kept"),
    )


def read_index(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each ``digest`` in the state with its ``keeper`` (id and locator), ``seen`` count and ``original`` locator."""
    state_df = (
        spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    )
    return state_df.toDF("digest", "keeper", "seen", "original").withColumn(
        "original", col("original.locator")
    )


def _with_digest_and_locator(df: DataFrame, digest: DigestFunction) -> DataFrame:
    locator = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("position"),
    )
    row = struct("doc_id", locator.alias("locator"))
    return df.select(
        digest(text_or_empty()).alias("digest"),
        row.alias("row"),
        text_or_empty().alias("text"),
    )


def _index_new_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    checkpoint: str,
    digest: DigestFunction,
    files_per_batch: int | None,
) -> None:
    session = spark.newSession()
    for name, value in STATE_STORE_CONFIG.items():
        session.conf.set(name, value)
    for name in INHERITED_CONFIG_KEYS:
        session.conf.set(name, spark.conf.get(name))

    reader = session.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    # The file stream source requires a directory or a glob, so pass a single file as a glob.
    stream_df = reader.parquet(
        f"{folder}/{{{name}}}"
        if folder and Folder(spark, folder).is_file(name)
        else path
    )

    # In a stream, current_timestamp() is the micro-batch time, so later batches cannot change the original.
    timestamped_df = _with_digest_and_locator(stream_df, digest).withColumn(
        "batch_time", current_timestamp()
    )
    index_df = timestamped_df.groupBy("digest").agg(
        F.max("row"), count("*"), F.min(struct("batch_time", "row.locator"))
    )
    writer = (
        index_df.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", checkpoint)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _compare_with_originals(
    new_rows_df: DataFrame,
    duplicate_digests_df: DataFrame,
    read_files: Callable[[Iterable[str]], DataFrame],
) -> DataFrame:
    """Return ``digest`` and ``row`` for new rows, setting ``other_text`` where the text differs from the original."""
    is_match = col("original").isNotNull()
    locator = col("row.locator")
    joined_df = lookup_join(
        new_rows_df,
        broadcast_if_small(duplicate_digests_df.select("digest", "original")),
        ["digest"],
    )
    joined_df = materialise(joined_df.withColumn("text", when(is_match, col("text"))))
    matched_df = joined_df.filter(is_match)

    originals_df = matched_df.filter(locator == col("original")).select(
        "original", "text"
    )
    missing_originals_df = broadcast_if_small(
        matched_df.select("original")
        .distinct()
        .subtract(originals_df.select("original"))
    )
    if files := [
        row.file
        for row in missing_originals_df.select("original.file").distinct().collect()
    ]:
        candidates_df = read_files(files).select(locator.alias("original"), "text")
        originals_df = originals_df.union(
            lookup_join(candidates_df, missing_originals_df, ["original"], "left_semi")
        )

    other_text = when(~col("text").eqNullSafe(col("original_text")), col("text")).alias(
        "other_text"
    )
    compared_df = lookup_join(
        matched_df, originals_df.toDF("original", "original_text"), ["original"]
    )
    return union_all(
        [
            compared_df.select("digest", "row", other_text),
            joined_df.filter(~is_match).select("digest", "row"),
        ]
    )


def _resolve_duplicate_groups(
    results_df: DataFrame, duplicate_digests_df: DataFrame
) -> DataFrame:
    """Add each row's ``keeper`` and group size from the index, regrouping by text for digests with a hash collision."""
    index_df = broadcast_if_small(duplicate_digests_df.drop("original"))
    singleton_defaults = {
        "keeper": coalesce("keeper", "row"),
        "seen": coalesce("seen", lit(1)),
    }
    joined_df = lookup_join(results_df, index_df, ["digest"]).withColumns(
        singleton_defaults
    )
    collisions_df = results_df.filter(col("other_text").isNotNull())
    if collisions_df.isEmpty():
        return joined_df.drop("other_text")

    colliding_digests_df = collisions_df.select("digest").distinct()
    group_keys = ["digest", "other_text"]
    colliding_rows_df = lookup_join(
        joined_df, colliding_digests_df, ["digest"], "left_semi"
    ).drop("keeper", "seen")
    groups_df = colliding_rows_df.groupBy(*group_keys).agg(
        F.max("row").alias("keeper"), count("*").alias("seen")
    )
    regrouped_df = lookup_join(
        colliding_rows_df, groups_df, group_keys, "inner", match_nulls=True
    )
    return (
        lookup_join(joined_df, colliding_digests_df, ["digest"], "left_anti")
        .unionByName(regrouped_df)
        .drop("other_text")
    )
