"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

A document is split into chunks of the maximum length, and the remainder into one chunk per set bit of its
length. Each chunk is its own sequence, and sequences of equal length form a bucket. A batch drawn from
one bucket needs no padding, and attention never crosses document boundaries.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from lendloom.llm.batches import (
    build_binary_array,
    split_batches_by_size,
    lengths_to_offsets,
    ship_package_to_executors,
)
from lendloom.llm.expressions import text_or_empty
from lendloom.llm.tokenising import worker_tokeniser
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, place long"


def pack_documents(
    docs: DataFrame,
    end_id: int,
    max_length: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build training sequences from ``docs`` by applying ``split_into_chunks``, then ``bucket_chunks``."""
    return bucket_chunks(split_into_chunks(docs, end_id, max_length, tokenizer_file))


def split_into_chunks(
    docs: DataFrame,
    end_id: int,
    max_length: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into power-of-two chunks, longest first.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, the token
    ``ids`` as little-endian unsigned 32-bit integers, ``task`` (the partition ID) and ``place`` (its index among that
    partition's chunks of equal length). The tokenizer file is read on the driver, by default from ``TOKENIZER_DIR``.

    A null or empty text produces one chunk containing only ``end_id``. Texts are never truncated. Document IDs are
    passed through, so rows with null IDs and duplicate rows are all packed. Other columns are not read.
    Empty input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence length must be a power of two.")
    ship_package_to_executors(docs.sparkSession)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_length: dict[int, int] = {}
        for batch in split_batches_by_size(batches):
            token_ids, doc_offsets = worker_tokeniser(tokenizer_json.value).encode(
                batch["text"]
            )
            doc_tokens = np.diff(doc_offsets) + 1
            doc_indices, lengths = compute_power_of_two_chunks(doc_tokens, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": build_binary_array(token_ids, 4 * chunk_offsets).cast(
                        pa.binary()
                    ),
                    "task": np.full(
                        len(lengths), TaskContext.get().partitionId(), np.int32
                    ),
                    "place": _assign_bucket_positions(lengths, counts_by_length),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def bucket_chunks(chunks: DataFrame) -> DataFrame:
    """Turn each chunk into a sequence with ``offset`` 0, a ``sequence_id`` and an ``index_in_bucket``.

    Both indices are contiguous from 0; ``sequence_id`` spans all buckets, longest first. To form batches of ``n``
    equal-length sequences, group by ``length`` and ``index_in_bucket // n``. The indices follow the documents'
    storage order and are derived from per-partition counts, so the chunks themselves are never sorted.
    """
    chunks = materialise(chunks)
    preceding_tasks = (
        Window.partitionBy("length")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = chunks.groupBy("length", "task").agg(count("*").alias("cut"))
    task_offsets = broadcast_if_small(
        counts.withColumn("first", zeroifnull(F.sum("cut").over(preceding_tasks)))
    )
    # Safe to collect: there is only one row per power of two.
    bucket_sizes = task_offsets.groupBy("length").agg(F.sum("cut")).collect()
    bucket_offset = sum(
        when(col("length") < length, size).otherwise(0).cast("long")
        for length, size in bucket_sizes
    )
    index = col("first") + col("place")
    index_columns = {
        "sequence_id": index + bucket_offset,
        "offset": lit(0).cast("long"),
        "index_in_bucket": index,
    }
    indexed = lookup_join(
        chunks, task_offsets, ["length", "task"], "inner"
    ).withColumns(index_columns)
    return indexed.drop("task", "place", "cut", "first")


def compute_power_of_two_chunks(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in order, given each document's token count."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // powers
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(powers, len(doc_tokens)), counts.ravel())


def _assign_bucket_positions(
    lengths: np.ndarray, counts_by_length: dict[int, int]
) -> np.ndarray:
    """Number the chunks of each length, continuing from ``counts_by_length``, which is updated in place."""
    positions = np.empty(len(lengths), np.int64)
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        positions[indices] = counts_by_length.get(length, 0) + np.arange(len(indices))
        counts_by_length[length] = positions[indices[-1]] + 1
    return positions
