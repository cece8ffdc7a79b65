import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftright

from lendloom.llm import lm_scoring, ppm
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, words
from tests.tables import values


def context_byte_pairs(text: str | None, order: int):
    data = ("\n" * order + " ".join(words(text)) + "\n").encode()
    return ((data[i - order : i], data[i]) for i in range(order, len(data)))


def reference_ppm_scores(train_texts: list, texts: list, order: int) -> list[float]:
    trie = defaultdict(Counter)
    for text in train_texts:
        for context, symbol in context_byte_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1

    def probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                byte: count
                for byte, count in trie[context[start:]].items()
                if byte not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    ngram_counts = [Counter(context_byte_pairs(text, order)) for text in texts]
    return [
        sum(
            count * math.log10(probability(*ngram))
            for ngram, count in doc_counts.items()
        )
        for doc_counts in ngram_counts
    ]


@pytest.mark.parametrize(
    ("order", "broadcast_entries", "trained_on"),
    [(4, 500, 40), (1, 0, 40), (3, 10**6, 0)],
)
def test_scores_match_reference_ppm_for_any_broadcast_limit(
    spark, order, broadcast_entries, trained_on
):
    rng = random.Random(19)
    texts = [
        *EDGE_CASE_TEXTS[:4],
        *[random_text(rng, 40) for _ in range(50)],
        *EDGE_CASE_TEXTS,
        "KA lo " * 20_000 + "q" * 100,
    ]
    train_texts = texts[:trained_on] + texts[:trained_on][-2:]
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    rows = [(None, texts[5]), (0, texts[0]), *enumerate(texts)]

    model = lm_scoring.train(documents(spark, enumerate(train_texts)), order)
    actual = values(
        lm_scoring.score(
            documents(spark, rows), model, broadcast_entries=broadcast_entries
        )
    )
    expected_scores = reference_ppm_scores(
        train_texts, [text for _, text in rows], order
    )
    for row, (doc_id, text), score in zip(actual, rows, expected_scores, strict=True):
        token_counts = [counts[token] for token in [*words(text), None]]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[:4] == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row[4:6] == pytest.approx((unigram_score, score), rel=1e-9)


def test_next_byte_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    trie = lm_scoring.train(
        documents(spark, [(1, random_text(random.Random(20), 300))]), order=3
    ).trie
    contexts = [
        int.from_bytes(context)
        for context in (b" ka", b"?ka", b"??a", b"???", b"\n\n\n")
    ]
    ngrams = spark.range(256).select("id", explode(lit(contexts)).alias("context"))
    log_probs = trie.log_probabilities(
        ngrams.select((col("context").cast("long") * 256 + col("id")).alias("gram"))
    )
    totals = log_probs.groupBy(shiftright("gram", 8)).agg(
        F.sum(F.pow(10, "log10_p")).alias("total")
    )
    assert values(totals, "total") == pytest.approx([1] * len(contexts))


def test_ngrams_are_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(ppm, "GRAMS_PER_PART", 3)
    texts = ["ka lo mi", "", "é"]
    actual = [[] for _ in texts]
    for ngrams, offsets in ppm.iter_ngrams(pa.array(texts), 2):
        for doc_ngrams, chunk in zip(actual, np.split(ngrams, offsets[1:-1])):
            doc_ngrams += chunk.tolist()
    assert actual == [
        [
            int.from_bytes(context) << 8 | byte
            for context, byte in context_byte_pairs(text, 2)
        ]
        for text in texts
    ]


def test_empty_input(spark):
    assert lm_scoring.score(
        documents(spark, []), lm_scoring.train(documents(spark, [(1, "ka")]))
    ).isEmpty()
