"""Tests for the carry-over model: features, data leakage and validation reports."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lendloom.plans.eligibility.panel import PANEL_KEY
from lendloom.plans.models import carry_over
from lendloom.plans.models.carry_over import CARRY_OVER_MODEL, FEATURES, SPLIT
from lendloom.plans.models.jobs import carry_over_model_build
from lendloom.sources.store import TableStore
from tests.compare import assert_matches_statement, assert_same_rows, connect
from tests.tables import append_to_warehouse, make_df, values


def auc(scores, labels) -> float:
    scores = scores.to_numpy()
    labels = labels.to_numpy()
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


@pytest.fixture(scope="module")
def built(spark, large_dir, tmp_path_factory) -> TableStore:
    output = str(tmp_path_factory.mktemp("carry_over"))
    carry_over_model_build(spark, large_dir, output=output)
    return TableStore(spark, output)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_features_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = carry_over_model_build(spark, data_dir)
    assert all(0 <= propensity <= 1 for propensity in values(scored_df, "propensity"))
    features_df = scored_df.drop("propensity")
    assert_matches_statement(
        features_df.columns,
        features_df.collect(),
        "carry_over_features",
        connect(data_dir),
    )


def test_model_is_calibrated_and_holdout_auc_is_on_par_with_previous_score(built):
    scores_pdf = built.read("carry_over_scores").toPandas()
    train_pdf = scores_pdf[scores_pdf[SPLIT] == "train"]
    holdout_pdf = scores_pdf[scores_pdf[SPLIT] != "train"]
    assert train_pdf.propensity.mean() == pytest.approx(
        train_pdf.flag_takeup.mean(), abs=0.002
    )
    baseline_scores = holdout_pdf.previous_scores_bin.fillna(
        holdout_pdf.previous_scores_bin.median()
    )
    assert (
        auc(holdout_pdf.propensity, holdout_pdf.flag_takeup)
        > auc(baseline_scores, holdout_pdf.flag_takeup) - 0.02
    )

    reported_auc = dict(values(built.read("carry_over_auc"), "split", "auc"))
    expected_auc = {
        split: auc(split_pdf.propensity, split_pdf.flag_takeup)
        for split, split_pdf in scores_pdf.groupby(SPLIT)
    }
    assert reported_auc == pytest.approx(expected_auc)
    assert (
        sum(values(built.read("carry_over_deciles"), "takeups"))
        == scores_pdf.flag_takeup.sum()
    )
    importances = dict(
        values(built.read("carry_over_importances"), "feature", "importance")
    )
    assert importances.keys() == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)


def test_holdout_rows_do_not_leak_into_training_and_saved_model_reproduces_scores(
    built, store
):
    features_df = built.read("carry_over_features")
    scored_df = built.read("carry_over_scores")
    CARRY_OVER_MODEL.train_and_store(
        features_df.where(col(SPLIT) == "train"), SPLIT, store
    )
    rescored_df = CARRY_OVER_MODEL.score(
        CARRY_OVER_MODEL.load(store), features_df.drop("flag_takeup")
    )
    propensities = [
        [row[-1] for row in values(df, *PANEL_KEY, "propensity")]
        for df in (rescored_df, scored_df)
    ]
    assert propensities[0] == pytest.approx(propensities[1], abs=1e-5)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_gives_constant_predictions(built, store, label):
    examples_df = built.read("carry_over_features").withColumn(
        "flag_takeup", lit(label)
    )
    assert set(
        values(
            CARRY_OVER_MODEL.train_and_store(examples_df, SPLIT, store), "propensity"
        )
    ) == {label}


def test_empty_input_returns_no_rows(spark, raw):
    assert carry_over_model_build(spark, append_to_warehouse(raw)).isEmpty()


def test_psi_uses_training_score_bins(spark):
    june, july = date(2025, 6, 30), date(2025, 7, 31)
    scores = {
        ("train", None): [0.1, 0.1, 0.5, 0.5],
        ("oot", june): [0.0, 0.5],
        ("oot", july): [0.49, 0.5, 0.6, 0.9],
    }
    rows = [
        (*group_key, score, 0)
        for group_key, group_scores in scores.items()
        for score in group_scores
    ]
    scored_df = make_df(
        spark,
        f"{SPLIT} string, business_date date, propensity double, flag_takeup int",
        rows,
    )
    report_df = carry_over.build_stability_report(
        scored_df, carry_over.build_decile_report(scored_df)
    )
    july_psi = float(np.log(3) / 4)
    overall_psi = float(np.log(2) / 6)
    expected = [
        ("oot", june, 2, 0.0, False),
        ("oot", july, 4, july_psi, True),
        ("oot", None, 6, overall_psi, False),
    ]
    assert_same_rows(report_df.collect(), expected)
    holdout_df = scored_df.where(col(SPLIT) != "train")
    assert (
        values(
            carry_over.build_stability_report(
                holdout_df, carry_over.build_decile_report(holdout_df)
            ),
            "psi",
        )
        == [None] * 3
    )
