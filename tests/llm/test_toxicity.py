"""The insults and group names in this module are synthetic nonsense words."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendloom.llm import interactions, queries, toxicity
from lendloom.llm.factorisation import FactorisationMachine
from lendloom.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    random_text,
    write_parquet_part,
)
from tests.tables import make_df, values

INSULTS = ["grubwort", "snarkle", "blightling"]
PRAISE = ["shimmerly", "dandiful", "wondrel"]
GROUPS = ["quorvians", "yelmish", "hobrans"]
VILLAINS = ["despotron", "tyrantix", "crueller"]


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", list(rows))


@pytest.mark.parametrize("filler", [8, 300])
def test_learns_term_interactions_when_no_single_term_is_predictive(spark, filler):
    # Insulting a group and praising a villain are toxic; the other two combinations are not.
    rng = random.Random(12)
    term_flags = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1600)]
    texts = [
        f"{rng.choice(INSULTS if is_insult else PRAISE)}, {random_text(rng, filler)} "
        f"{rng.choice(GROUPS if targets_group else VILLAINS)}!"
        for is_insult, targets_group in term_flags
    ]
    y_true = np.array(
        [int(is_insult == targets_group) for is_insult, targets_group in term_flags]
    )
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, enumerate(y_true[:1200].tolist()))

    def held_out_accuracy(rank: int) -> float:
        scores = toxicity.train(docs_df, labels_df, rank=rank).scores(
            pa.array(texts[1200:])
        )
        return ((scores >= 0.5) == y_true[1200:]).mean()

    assert held_out_accuracy(rank=4) > 0.95
    assert held_out_accuracy(rank=0) < 0.65


def test_learns_interactions_between_words_outside_top_1000(spark):
    rng = random.Random(19)
    words = [
        [[f"{rng.getrandbits(32):08x}" for _ in range(10)] for _ in range(2)]
        for _ in range(2)
    ]
    class_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(5500)]
    texts = [
        f"{rng.choice(words[0][left])} {random_text(rng, 300)} {rng.choice(words[1][right])}"
        for left, right in class_pairs
    ]
    top_words = dict(
        Counter(word for text in texts for word in set(text.split())).most_common(1000)
    )
    assert top_words.keys().isdisjoint(np.ravel(words))

    y_true = np.array([int(left == right) for left, right in class_pairs])
    model = toxicity.train(
        documents(spark, enumerate(texts)),
        labels(spark, enumerate(y_true[:5000].tolist())),
    )
    assert (
        (model.scores(pa.array(texts[5000:])) >= 0.5) == y_true[5000:]
    ).mean() > 0.95


def test_interaction_feature_selection_matches_brute_force(monkeypatch):
    monkeypatch.setattr(interactions, "LARGEST_BLOCK", 7)
    monkeypatch.setattr(interactions, "ENTRIES_AT_ONCE", 100)
    rng = np.random.default_rng(20)
    has_feature = rng.random((200, 40)) < np.linspace(0, 0.5, 40)
    residuals = rng.uniform(-1, 1, 200)

    def interaction_score(i: int, j: int) -> float:
        pair_residuals = residuals[has_feature[:, i] & has_feature[:, j]]
        totals_by_sign = [
            pair_residuals[pair_residuals > 0].sum(),
            -pair_residuals[pair_residuals < 0].sum(),
        ]
        return 4 * sum(
            total * np.log(2 * total / sum(totals_by_sign))
            for total in totals_by_sign
            if total
        )

    expected = [any(interaction_score(i, j) >= 9 for j in range(40)) for i in range(40)]
    examples = interactions.Examples(
        np.nonzero(has_feature)[1], np.append(0, has_feature.sum(axis=1).cumsum()), 40
    )
    assert (
        interactions.select_interaction_features(examples, residuals, 9).tolist()
        == expected
    )
    assert any(expected) and not all(expected)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(22)
    rows = [
        (doc_id, f"{random_text(rng, 20)} {INSULTS[0] * (doc_id % 4 == 0)}")
        for doc_id in range(300)
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(300)]

    def train_and_score(data_dir, flip_held_out: bool) -> list:
        write_parquet_part(
            data_dir / "documents.parquet",
            {"doc_id": pa.int64(), "text": pa.string()},
            rows,
        )
        label_rows = [
            (doc_id, int((doc_id % 4 == 0) != (flip_held_out and held_out[doc_id])))
            for doc_id in range(300)
        ]
        write_parquet_part(
            data_dir / "labels.parquet",
            {"doc_id": pa.int64(), "toxic": pa.int32()},
            label_rows,
        )
        return values(queries.toxicity_scores(spark, data_dir))

    actual = train_and_score(tmp_path / "true", False)
    assert actual == train_and_score(tmp_path / "flipped", True)
    assert [(row[1], row[3]) for row in actual] == [
        (held_out[doc_id], int(doc_id % 4 == 0)) for doc_id in range(300)
    ]


def test_factorisation_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(13)
    model = FactorisationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(2, 6))
    )
    pairwise_sum = sum(
        model.factors[:, i] @ model.factors[:, j] for i, j in [(0, 2), (0, 5), (2, 5)]
    )
    logits = np.array(
        [
            0.3 + model.weights[[0, 2, 5]].sum() + pairwise_sum,
            0.3,
            0.3 + model.weights[1],
        ]
    )
    actual = model.probabilities(np.array([0, 2, 5, 1]), np.array([0, 3, 3, 4]))
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_document(spark):
    rng = random.Random(14)
    rows = [
        (doc_id, f"{random_text(rng, 200)} {rng.choice(INSULTS) * (doc_id % 5 == 0)}")
        for doc_id in range(900)
    ]
    labels_df = labels(
        spark,
        [
            *[(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)],
            (0, 0),
            (1, None),
            (None, 1),
        ],
    )
    model = toxicity.train(
        documents(spark, [*rows, rows[0], (2, None)]), labels_df, max_examples=700
    )

    long_text = f"{random_text(rng, 200)} " * 2000
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (10, long_text),
            (11, long_text + "“SNARKLES”"),
            (None, "ka"),
            (None, "ka"),
        ],
    )
    assert all(
        0 <= score <= 1
        for score in values(toxicity.score_toxicity(docs_df, model), "score")
    )
    filtered_df = toxicity.drop_toxic(docs_df, model, 0.7)
    assert row_multiset(docs_df, "doc_id", "score") - row_multiset(
        filtered_df, "doc_id", "score"
    ) == {(11, "extra"): 1}


def test_empty_training_set_scores_every_document_one_half(spark):
    model = toxicity.train(documents(spark, []), labels(spark, []))
    assert values(
        toxicity.score_toxicity(documents(spark, [(1, "ka"), (2, None)]), model),
        "score",
    ) == [0.5, 0.5]
    assert toxicity.drop_toxic(documents(spark, []), model, 0.7).isEmpty()


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    confusion_matrix = row_multiset(
        scored_df.join(read_table(spark, large_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.97
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )


def test_does_not_overfit_with_few_toxic_examples(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    y_true, y_score = np.array(
        values(
            scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id"),
            "toxic",
            "score",
        )
    ).T
    assert (y_score[y_true == 1, None] > y_score[y_true == 0]).mean() > 0.93
