"""Score documents with a byte-level PPM language model and an add-one unigram baseline.

Both models are tables of exact counts over all training text. For scoring, a bounded number of the most frequent
words and n-grams is broadcast and summed during the scan. The remaining items are rare, so they produce few
rows, which are joined to the full tables. The broadcast cutoff does not affect the scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    when,
    zeroifnull,
)

from lendloom.llm.batches import (
    split_batches_by_size,
    sum_segments,
    ship_package_to_executors,
    split_words,
)
from lendloom.llm.expressions import text_or_empty
from lendloom.llm.ppm import END_TOKEN, MAX_ORDER, ContextTrie, iter_ngrams
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import union_all

# Shared by words and n-grams: broadcasting either kind of entry saves one joined row per occurrence.
MAX_BROADCAST_ENTRIES = 800_000
# Longer words are resolved by the join, so the broadcast is also bounded in bytes.
_MAX_BROADCAST_WORD_LENGTH = 40
_MAX_SLICE_BYTES = 3 << 20
_PARTIAL_SUM_FIELDS = {
    "doc_id": "long",
    "n_words": "long",
    "word_sum": "double",
    "rare_words": "array<string>",
    "n_bytes": "long",
    "gram_sum": "double",
    "rare_grams": "array<long>",
}


@dataclass(frozen=True)
class LanguageModel:
    """A PPM context ``trie`` and the ``count`` of each ``word``, with the end of a text counted as ``END_TOKEN``."""

    trie: ContextTrie
    words: DataFrame


def train(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Count all words and n-grams in the ASCII-lowercased ``text`` column. Duplicate rows are counted each time."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    ship_package_to_executors(docs.sparkSession)

    def count_words_and_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["word", "gram", "count"]
        for batch in split_batches_by_size(batches, _MAX_SLICE_BYTES):
            texts = pc.ascii_lower(batch["text"]).cast(pa.string())
            tokens = pa.concat_arrays(
                [split_words(texts).values, pa.repeat(END_TOKEN, len(texts))]
            )
            words, counts = tokens.value_counts().flatten()
            yield pa.record_batch(
                [words, pa.nulls(len(words), pa.int64()), counts], column_names
            )
            for chunk, _ in iter_ngrams(texts, order):
                ngrams, counts = np.unique(chunk, return_counts=True)
                yield pa.record_batch(
                    [pa.nulls(len(ngrams), pa.string()), ngrams, counts], column_names
                )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_words_and_ngrams, "word string, gram long, count long"
    )
    counts = materialise(
        partial_counts.groupBy("word", "gram").agg(F.sum("count").alias("count"))
    )
    ngrams, words = (
        counts.select(key, "count").filter(col(key).isNotNull())
        for key in ("gram", "word")
    )
    return LanguageModel(ContextTrie.from_counts(ngrams, order), words)


def score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return each row's ``doc_id``, PPM log10 probability as ``score``, and ``bits_per_byte``.

    The baseline's tokens are the words plus one end token. ``n_tokens`` is the document's token count, ``n_known``
    the number of those seen in training, and ``train_tokens`` the total training token count. ``base_score`` is the
    document's log10 probability with add-one smoothing and one vocabulary slot for unknown words.

    A null or empty text is scored as just the end token. Texts are never truncated, and a model trained on no text
    assigns all bytes equal probability. IDs are passed through, so rows with null IDs and duplicate rows each
    produce an output row. Other columns are not read. Empty input returns an empty result.
    """
    ship_package_to_executors(docs.sparkSession)
    is_end_token = col("word") == END_TOKEN
    totals = model.words.agg(
        F.sum("count"), count("*"), F.sum(when(is_end_token, col("count")))
    ).first()
    train_tokens, vocab_size, train_texts = (total or 0 for total in totals)
    words = model.words.withColumn("log10_p", log10(col("count") + 1))
    short_words = words.filter(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent_entries = _select_most_frequent(
        union_all([short_words, model.trie.known_grams()]), broadcast_entries
    )
    partial_sums = _score_frequent_items(docs, frequent_entries, model.trie.order)
    partial_sums = materialise(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )

    rare_words = partial_sums.select("row", explode("rare_words").alias("word"))
    rare_ngrams = partial_sums.select("row", explode("rare_grams").alias("gram"))
    ngram_log_probs = model.trie.log_probabilities(
        rare_ngrams.select("gram").distinct()
    )
    rare_log_probs = union_all(
        [
            lookup_join(rare_words, words, ["word"], "inner").select(
                "row", col("log10_p").alias("of_word")
            ),
            lookup_join(rare_ngrams, ngram_log_probs, ["gram"], "inner").select(
                "row", col("log10_p").alias("of_gram")
            ),
        ]
    )
    rare_sums = rare_log_probs.groupBy("row").agg(
        count("of_word").alias("known"),
        F.sum("of_word").alias("of_words"),
        F.sum("of_gram").alias("of_grams"),
    )

    n_tokens = col("n_words") + 1
    n_known = col("n_frequent") + zeroifnull("known") + int(train_texts > 0)
    log_numerator = (
        col("word_sum") + zeroifnull("of_words") + math.log10(train_texts + 1)
    )
    log10_p = col("gram_sum") + zeroifnull("of_grams")
    frequent_sums = partial_sums.withColumn(
        "n_frequent", col("n_words") - size("rare_words")
    )
    return frequent_sums.join(rare_sums, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        log10_p.alias("score"),
        (-log10_p / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
    )


def _select_most_frequent(df: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` rows with the highest ``count``, using a log-scale histogram to avoid a sort."""
    count_bin = floor(4 * log2("count"))
    total_rows, min_bin = 0, math.inf
    for bin_index, bin_size in sorted(
        df.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + bin_size) > limit:
            break
        min_bin = bin_index
    return df.filter(count_bin >= min_bin).drop("count").toArrow()


def _score_frequent_items(docs: DataFrame, entries: pa.Table, order: int) -> DataFrame:
    tables = [
        entries.select([key, "log10_p"]).drop_null().combine_chunks()
        for key in ("word", "gram")
    ]
    lookups = docs.sparkSession.sparkContext.broadcast(tables)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _MAX_SLICE_BYTES):
            texts = pc.ascii_lower(batch["text"]).cast(pa.string())
            word_lists = split_words(texts)
            words = [
                (word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))
            ]
            ngrams = (
                (pa.array(chunk), offsets)
                for chunk, offsets in iter_ngrams(texts, order)
            )
            columns = [
                batch["doc_id"],
                *_lookup_log_probs(words, lookups.value[0]),
                *_lookup_log_probs(ngrams, lookups.value[1]),
            ]
            yield pa.record_batch(columns, list(_PARTIAL_SUM_FIELDS))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _PARTIAL_SUM_FIELDS.items())
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(compute_partial_sums, schema)


def _lookup_log_probs(
    chunks: Iterable[tuple[pa.Array, np.ndarray]], lookup: pa.Table
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's item count, the ``log10_p`` sum of items found in ``lookup``, and its unmatched items."""
    counts = 0
    sums = 0
    rare_offsets = 0
    rare_items = []
    for items, offsets in chunks:
        log_probs = (
            lookup["log10_p"]
            .take(pc.index_in(items, lookup.column(0)))
            .combine_chunks()
        )
        rare_indices = (
            pc.indices_nonzero(log_probs.is_null()).to_numpy().astype(np.int64)
        )
        counts += np.diff(offsets)
        sums += sum_segments(log_probs.fill_null(0).to_numpy(), offsets)
        rare_offsets += np.searchsorted(rare_indices, offsets)
        rare_items.append(items.take(rare_indices))
    return (
        counts,
        sums,
        pa.ListArray.from_arrays(rare_offsets, pa.concat_arrays(rare_items)),
    )
