"""Tests that reports reuse a stored mart only when its parameters and source match the request."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from lendloom.catalog import get_all_jobs
from lendloom.plans.offers.rules import TakeupWindow
from lendloom.plans.scores.consolidation import ScoreFeed
from tests.compare import assert_matches_statement, connect
from tests.tables import values

JOBS = get_all_jobs()
MART_BUILDERS = [
    "takeup_dashboard_refresh",
    "eligible_offer_panel",
    "collection_feature_mart",
]
MART_READERS = [
    "campaign_category_mix",
    "carry_over_score_validation",
    "collection_feature_correlation",
    "collection_recovery_by_cohort",
    "collection_recovery_by_intensity",
    "journey_dropoff_funnel",
    "loan_call_timing",
    "score_bin_migration",
    "score_bins_by_product",
    "score_coverage",
    "takeup_by_age_tier",
    "takeup_by_propensity",
    "takeup_measure_rollup",
]


@pytest.fixture(scope="module")
def marts(spark, awkward_dir, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("marts"))
    JOBS["propensity_score_consolidation"](spark, awkward_dir, output=output)
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda name: JOBS[name](spark, awkward_dir, output=output),
                MART_BUILDERS,
            )
        )
    return output


@pytest.fixture(scope="module")
def database(awkward_dir):
    return connect(awkward_dir)


@pytest.mark.parametrize(
    ("builder", "options", "name"),
    [
        ("offer_base_snapshot", {"as_of": date(2025, 2, 28)}, "score_coverage"),
        (
            "eligible_offer_panel",
            {"window": TakeupWindow.SAME_MONTH},
            "offer_cohort_performance",
        ),
        (
            "collection_feature_mart",
            {"period": (date(2020, 1, 1), date(2020, 1, 2))},
            "collection_recovery_by_cohort",
        ),
    ],
)
def test_mart_built_with_different_parameters_is_not_reused(
    spark, awkward_dir, output, database, builder, options, name
):
    JOBS[builder](spark, awkward_dir, output=output, **options)
    report = JOBS[name](spark, awkward_dir, marts=output)
    assert_matches_statement(report.columns, report.collect(), name, database)


def test_mart_built_from_different_source_is_not_reused(spark, sample_dir, marts):
    report = JOBS["score_bin_distribution"](spark, sample_dir, marts=marts)
    assert_matches_statement(
        report.columns, report.collect(), "score_bin_distribution", connect(sample_dir)
    )


def test_configured_feeds_propagate_to_dashboard_and_target_list(
    spark, awkward_dir, output
):
    JOBS["propensity_score_consolidation"](
        spark, awkward_dir, output=output, feeds=[ScoreFeed("none", "new", "iter0")]
    )
    for name in ("takeup_dashboard_refresh", "campaign_target_list"):
        assert set(
            values(
                JOBS[name](spark, awkward_dir, output=output), "propensity_score_bin"
            )
        ) == {None}
