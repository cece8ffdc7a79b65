"""Score texts for toxicity with a factorization machine over hashed terms.

A term is a word or a short byte prefix of one, so inflected forms of a word share features. Features are binary:
one slur has the same weight in a book as in a sentence. In addition to per-term weights, the model learns pairwise
interactions, such as an insult combined with the mention of a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from lendloom.llm.batches import (
    Words,
    split_batches_by_size,
    lengths_to_offsets,
    get_data_and_offsets,
    splitmix64_finalise,
    ship_package_to_executors,
    sorted_distinct,
    hash_strings,
    iter_text_slices,
)
from lendloom.llm.expressions import text_or_empty
from lendloom.llm.factorisation import FactorisationMachine
from lendloom.llm.fitting import sample_by_hash
from lendloom.llm.interactions import (
    MAX_STATISTIC_PER_EXAMPLE,
    Examples,
    chi_squared_threshold,
    fit_sparse_model,
)
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise

PREFIX_BYTE_LENGTHS = (4, 5, 6, 7, 8)
SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\s]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization ``machine`` and its vocabulary of hashed ``terms``, in feature order."""

    terms: pa.Array
    machine: FactorisationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        chunks = [
            self.machine.probabilities(*_extract_features(texts[rows], self.terms))
            for rows in iter_text_slices(texts)
        ]
        return np.concatenate([[], *chunks])


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    significance: float = 0.001,
    common_terms: int = 128,
    rank: int = 4,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents that have a ``toxic`` label in ``labels``.

    Every term in those texts is a candidate feature, with no cap on vocabulary size. A term is selected if it passes
    a test at the given ``significance`` level, alone or in interaction with any other term; parameters of the rest
    stay zero to avoid overfitting. The ``common_terms`` most frequent terms skip the test because they are proxies
    for text length and language. Null labels and ids are ignored. Duplicate texts count once, and as toxic if any of
    their labels is. With no training examples, every score is 0.5.
    """
    ship_package_to_executors(docs.sparkSession)
    is_toxic = F.max(col("toxic").cast("boolean")).cast("long").alias("toxic")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(is_toxic)
    )
    sampled_labels = broadcast_if_small(
        sample_by_hash(doc_labels, "doc_id", max_examples, doc_labels.count())
    )
    labelled_docs = lookup_join(
        docs.select("doc_id", text_or_empty().alias("text")),
        sampled_labels,
        ["doc_id"],
        "inner",
    )
    examples = materialise(labelled_docs.groupBy("text").agg(is_toxic))

    term_stats = materialise(_compute_term_statistics(examples))
    pair_threshold = chi_squared_threshold(significance, tries=term_stats.count())
    top_terms = [
        row.term
        for row in term_stats.orderBy(desc("texts"), desc("evidence"), "term").take(
            common_terms
        )
    ]
    is_preselected = (col("evidence") >= chi_squared_threshold(significance)) | col(
        "term"
    ).isin(top_terms)
    # Prune terms that occur in too few texts to pass the interaction test, regardless of the labels.
    candidates = term_stats.filter(
        is_preselected | (col("texts") * MAX_STATISTIC_PER_EXAMPLE >= pair_threshold)
    )
    terms, preselected_mask = (
        candidates.select("term", is_preselected.alias("free"))
        .toArrow()
        .sort_by("term")
        .columns
    )
    terms = terms.combine_chunks()
    selected_mask, machine = fit_sparse_model(
        *_collect_examples(examples, terms),
        preselected_mask.to_numpy(),
        rank,
        pair_threshold,
    )
    return ToxicityModel(terms.filter(selected_mask), machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the estimated probability that each row's text is toxic.

    The score depends only on the text, which is never truncated, so duplicate texts and rows get the same score. A
    null or empty text has no terms and gets the model's base rate. An existing ``score`` column is replaced and all
    others pass through. Empty input gives an empty result.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below the threshold."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_package_to_executors(docs.sparkSession)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity(text_or_empty())


def _hash_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words of the texts and a matrix of 64-bit term hashes with one row per distinct word."""
    words = Words.of(pc.replace_substring_regex(texts, SEPARATOR_PATTERN, " "))
    vocabulary = pc.utf8_lower(words.vocabulary)
    data, offsets = get_data_and_offsets(vocabulary)
    prefixes = np.append(data, np.zeros(8, np.uint8))[
        offsets[:-1, None] + np.arange(8)
    ].view("<u8")[:, 0]
    word_hashes = hash_strings(vocabulary)
    prefix_hashes = [
        np.where(
            np.diff(offsets) >= size,
            splitmix64_finalise(prefixes << 64 - 8 * size),
            word_hashes,
        )
        for size in PREFIX_BYTE_LENGTHS
    ]
    return words, np.stack([word_hashes, *prefix_hashes], axis=1).view(np.int64)


def _extract_features(
    texts: pa.Array, known_terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``known_terms`` indices of each text's distinct terms in CSR layout, as ``(indices, offsets)``."""
    words, terms = _hash_terms(texts)
    term_indices = (
        pc.index_in(terms.ravel(), known_terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(terms.shape)
    )
    positions = np.flatnonzero((term_indices >= 0).any(axis=1)[words.ids])
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[positions]
    feature_indices = term_indices[words.ids[positions]]
    packed_pairs = sorted_distinct(
        (text_indices[:, None] << 32 | feature_indices)[feature_indices >= 0]
    )
    return packed_pairs & 0xFFFFFFFF, np.searchsorted(
        packed_pairs >> 32, np.arange(len(texts) + 1)
    )


def _collect_examples(
    examples: DataFrame, terms: pa.Array
) -> tuple[Examples, np.ndarray]:
    """Collect features over ``terms`` and labels to the driver, one partition at a time, in deterministic order."""

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        chunks = (
            _extract_features(texts[rows], terms) for rows in iter_text_slices(texts)
        )
        text_features = (
            ids
            for indices, offsets in chunks
            for ids in np.split(indices.astype(np.int32), offsets[1:-1])
        )
        return pa.array([ids.tobytes() for ids in text_features], pa.binary())

    rows = sorted(
        examples.select(
            xxhash64("text"), "toxic", encode_features("text").alias("features")
        ).toLocalIterator()
    )
    features = np.frombuffer(b"".join(row.features for row in rows), np.int32)
    offsets = lengths_to_offsets(
        [len(row.features) // features.itemsize for row in rows]
    )
    return Examples(features, offsets, len(terms)), np.array(
        [row.toxic for row in rows], np.int64
    )


def _compute_term_statistics(examples: DataFrame) -> DataFrame:
    """Return document frequency and the likelihood-ratio statistic against the label for terms in multiple texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words, terms = _hash_terms(batch["text"])
            term_sets = [
                sorted_distinct(terms[ids].ravel())
                for ids in np.split(words.ids, words.bounds[1:-1])
            ]
            rows = pa.table(
                {
                    "term": np.concatenate(term_sets),
                    "toxic": np.repeat(batch["toxic"], list(map(len, term_sets))),
                }
            )
            batch_counts = rows.group_by("term", use_threads=False).aggregate(
                [("toxic", "count"), ("toxic", "sum")]
            )
            yield from batch_counts.to_batches()

    num_texts, num_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    partial_counts = examples.mapInArrow(
        count_terms, "term long, toxic_count long, toxic_sum long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic_count").alias("texts"), F.sum("toxic_sum").alias("toxic")
    )

    def log_likelihood(total: Column, positives: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )

    alt_log_likelihood = log_likelihood(counts.texts, counts.toxic) + log_likelihood(
        num_texts - counts.texts, num_toxic - counts.toxic
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(lit(num_texts), lit(num_toxic))
    )
    return counts.filter(col("texts") > 1).select(
        "term", "texts", g_statistic.alias("evidence")
    )
