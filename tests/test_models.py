"""Tests for trained models: holdout accuracy, label leakage and model persistence."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from lendloom.plans.models import jobs, payment, propensity
from lendloom.plans.models.default_risk import CREDIT_SCORE, FEATURES
from lendloom.plans.models.feeds import NUMERIC_FEATURES
from lendloom.plans.models.propensity import TAKEUP_MODEL
from lendloom.sources.warehouse import Warehouse
from tests.compare import assert_matches_statement, assert_same_rows, connect
from tests.tables import append_to_warehouse, make_df, values


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def best_single_feature_auc(df: pd.DataFrame, label: str, features: list[str]) -> float:
    feature_aucs = [
        auc(df[label], df[name].fillna(df[name].median())) for name in features
    ]
    return max(max(value, 1 - value) for value in feature_aucs)


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def lowest_log_loss(df: pd.DataFrame, features: list[str]) -> float:
    design_matrix = (
        ((df[features] - df[features].mean()) / df[features].std())
        .assign(one=1)
        .to_numpy()
    )
    weights = np.zeros(len(features) + 1)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        )
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (df.default_flag.to_numpy() - probabilities)
        )
    return log_loss(df.default_flag, probabilities)


def assert_importances_descend(store, model_name: str, num_features: int) -> None:
    importances = [
        importance
        for _, importance in values(
            store.read(f"{model_name}_importances"), "place", "importance"
        )
    ]
    assert len(importances) == num_features
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_payment_tree(spark, large_dir, output, store):
    jobs.payment_decision_tree(spark, large_dir, output=output)
    loans = store.read("payment_tree_scores").toPandas()
    train_df = loans[~loans.is_test]
    test_df = loans[loans.is_test]
    assert 0.25 < loans.is_test.mean() < 0.35

    leaves = train_df.groupby("p_paid").paid.agg(["size", "mean"])
    assert 1 < len(leaves) <= 32 and leaves["size"].min() >= 50
    assert list(leaves["mean"]) == pytest.approx(list(leaves.index))
    assert set(test_df.p_paid) <= set(leaves.index)

    holdout_auc = auc(test_df.paid, test_df.p_paid)
    assert (
        holdout_auc > best_single_feature_auc(test_df, "paid", payment.FEATURES) - 0.03
    )
    assert dict(values(store.read("payment_tree_auc"), "split", "auc"))[
        "test"
    ] == pytest.approx(holdout_auc)
    assert_importances_descend(store, "payment_tree", len(payment.FEATURES))


def test_credit_score_converges_to_optimal_log_loss(spark, large_dir, output, store):
    scored = jobs.credit_default_logistic(spark, large_dir, output=output)
    train_df = scored.where("NOT is_test").toPandas()
    optimal_loss = lowest_log_loss(train_df, FEATURES)
    assert log_loss(train_df.default_flag, train_df.p_default) == pytest.approx(
        optimal_loss, abs=1e-6
    )
    assert_same_rows(
        CREDIT_SCORE.score(
            CREDIT_SCORE.load(store), scored.drop("p_default")
        ).collect(),
        scored.collect(),
    )


def test_credit_score_is_robust_to_extreme_income(spark):
    rows = [
        (20 + n, 1e300 if n == 0 else 1e6 * n, n / 40, int(n % 3 == 1 or n > 30))
        for n in range(40)
    ]
    borrowers = make_df(
        spark,
        "age int, monthly_income double, debt_ratio double, default_flag int",
        rows,
    )
    scored = CREDIT_SCORE.score(
        CREDIT_SCORE.fit(borrowers.coalesce(1)), borrowers
    ).toPandas()
    assert (
        scored.p_default.between(0, 1).all()
        and auc(scored.default_flag, scored.p_default) > 0.6
    )


@pytest.mark.parametrize(
    ("outliers", "barred"),
    [
        ([("debt_ratio", 1e12, 1)], None),
        ([("monthly_income", 1e300, 0)], None),
        ([("debt_ratio", 1e12, 0)], "debt_ratio"),
        ([("debt_ratio", 1e30, 1), ("monthly_income", 1e18, 1)], "monthly_income"),
    ],
)
def test_credit_score_converges_despite_outliers(spark, outliers, barred):
    # An outlier that follows its feature's trend adds no loss. One that opposes it forces the coefficient to about zero.
    rng = np.random.default_rng(1)
    inliers = pd.DataFrame(
        rng.uniform([20, 1e6, 0], [60, 2e7, 1], (300, 3)), columns=FEATURES
    )
    log_odds = 4 * inliers.debt_ratio - inliers.monthly_income / 5e6 - 1
    inliers["default_flag"] = (rng.logistic(size=300) < log_odds).astype(int)
    outlier_rows = [
        inliers[:1].assign(**{feature: value}, default_flag=label)
        for feature, value, label in outliers
    ]
    borrowers = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat([inliers, *outlier_rows], ignore_index=True))
    )

    scored = CREDIT_SCORE.score(
        CREDIT_SCORE.fit(borrowers.coalesce(1)), borrowers
    ).toPandas()
    optimal_loss = (
        lowest_log_loss(inliers, [name for name in FEATURES if name != barred])
        * len(inliers)
        / len(scored)
    )
    assert log_loss(scored.default_flag, scored.p_default) == pytest.approx(
        optimal_loss, abs=1e-4
    )


def test_empty_training_set_does_not_overwrite_stored_model(
    spark, awkward_dir, raw, output, store
):
    jobs.credit_default_logistic(spark, awkward_dir, output=output)
    tables = [
        f"credit_score_{suffix}" for suffix in ("model", "scores", "auc", "importances")
    ]
    versions_before = list(map(store.current, tables))
    assert jobs.credit_default_logistic(
        spark, append_to_warehouse(raw), output=output
    ).isEmpty()
    assert all(versions_before) and list(map(store.current, tables)) == versions_before


def test_credit_score_examples_match_reference_sql(spark, awkward_dir):
    scored = jobs.credit_default_logistic(spark, awkward_dir)
    assert all(0 <= probability <= 1 for probability in values(scored, "p_default"))
    examples = scored.drop("is_test", "p_default")
    assert_matches_statement(
        examples.columns,
        examples.collect(),
        "credit_score_examples",
        connect(awkward_dir),
    )


def test_takeup_model_beats_single_feature_baselines_on_holdout(
    spark, large_dir, output, store
):
    jobs.takeup_propensity_model(spark, large_dir, output=output)
    offers = store.read("takeup_propensity_scores").toPandas()
    train_df = offers[offers.split_tagging == "train"]
    holdout_df = offers[offers.split_tagging != "train"]
    assert train_df.propensity.mean() == pytest.approx(
        train_df.flag_takeup.mean(), abs=0.005
    )
    assert auc(holdout_df.flag_takeup, holdout_df.propensity) > best_single_feature_auc(
        holdout_df, "flag_takeup", NUMERIC_FEATURES
    )
    assert values(store.read("takeup_propensity_auc"), "split") == [
        "oot",
        "test",
        "train",
    ]
    assert_importances_descend(store, "takeup_propensity", len(NUMERIC_FEATURES) + 1)

    edge_cases = [
        {},
        {
            "device_make": "Unseen",
            "balance_min_1m": float("nan"),
            "transfers_3m": float("-inf"),
        },
    ]
    scored = TAKEUP_MODEL.score(
        TAKEUP_MODEL.load(store), make_df(spark, "propensity_feeds", edge_cases)
    )
    assert [0 < probability < 1 for probability in values(scored, "propensity")] == [
        True,
        True,
    ]


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, store):
    offers = propensity.examples(Warehouse(spark, awkward_dir).score_feeds)
    flipped = offers.withColumn(
        "flag_takeup", expr("if(split_tagging = 'train', flag_takeup, 1 - flag_takeup)")
    )
    original_scores, flipped_scores = (
        TAKEUP_MODEL.train_and_store(examples, "split_tagging", store)
        .select("primary_key", "propensity")
        .collect()
        for examples in (offers, flipped)
    )
    assert_same_rows(original_scores, flipped_scores)


@pytest.mark.parametrize(
    ("splits", "wanted"), [(["test"], [0.5]), (["train", "train", "oot"], [0, 0, 0])]
)
def test_takeup_model_handles_empty_or_single_class_training_set(
    spark, raw, splits, wanted
):
    rows = [
        {
            "feed": "new_dev",
            "primary_key": "k",
            "flag_takeup": 0,
            "split_tagging": split,
        }
        for split in splits
    ]
    assert (
        values(
            jobs.takeup_propensity_model(
                spark, append_to_warehouse(raw, propensity_feeds=rows)
            ),
            "propensity",
        )
        == wanted
    )
