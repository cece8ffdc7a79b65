"""Tests that approximate aggregates and random samples stay within their stated error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from lendloom.operators.reshape import union_all
from lendloom.plans.collection.jobs import MAIN_FEATURES, collection_feature_quantiles
from lendloom.plans.journeys.jobs import campaign_reach_estimate
from lendloom.plans.offers.diagnostics import AUDIT_COLUMNS, sample_offers_for_audit
from lendloom.plans.offers.jobs import offer_audit_sample
from lendloom.plans.scores.jobs import score_quantiles
from lendloom.plans.statements import load_statement
from tests.compare import connect
from tests.tables import make_df, values


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def database(data_dir):
    return connect(data_dir)


def assert_valid_quartiles(quartiles, sorted_values) -> None:
    rank_tolerance = 0.01 * len(sorted_values) + 1
    for probability, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank, f"{value} does not occur"
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_score_quantiles(spark, data_dir, database):
    groups = defaultdict(list)
    scores_query = f"SELECT period, source, propensity_score FROM ({load_statement('propensity_score_consolidation')})"
    for period, source, score in database.execute(scores_query).fetchall():
        if score is not None and not math.isnan(score):
            groups[f"{period:%Y-%m}", source].append(score)
    actual = score_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for month, source, count, min_score, *quartiles, max_score in actual:
        sorted_scores = sorted(groups[month, source])
        assert (count, min_score, max_score) == (
            len(sorted_scores),
            sorted_scores[0],
            sorted_scores[-1],
        )
        assert_valid_quartiles(quartiles, sorted_scores)


def test_collection_feature_quantiles(spark, data_dir, database):
    cursor = database.execute(
        f"SELECT {', '.join(MAIN_FEATURES)} FROM ({load_statement('collection_features')})"
    )
    columns = dict(zip(MAIN_FEATURES, zip(*cursor.fetchall())))
    actual = collection_feature_quantiles(spark, data_dir).collect()
    assert [row.feature_name for row in actual] == MAIN_FEATURES
    for (
        name,
        null_count,
        count,
        min_value,
        *quartiles,
        max_value,
        mean,
        stddev,
    ) in actual:
        sorted_values = sorted(value for value in columns[name] if value is not None)
        assert (null_count, count, min_value, max_value) == (
            columns[name].count(None),
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert (mean, stddev) == pytest.approx(
            (statistics.mean(sorted_values), statistics.stdev(sorted_values))
        )
        assert_valid_quartiles(quartiles, sorted_values)


def test_campaign_reach(spark, data_dir, database):
    keyword_labels = [
        ("SENT", "Sent"),
        ("VIEW", "View"),
        ("IMPRESS", "View"),
        ("CLICK", "Click"),
        ("", "Other"),
    ]
    groups = defaultdict(list)
    events_query = "SELECT customer_id, event_time, event_name, campaign_name, campaign_type FROM app_events"
    for (
        customer_id,
        event_time,
        event_name,
        campaign_name,
        campaign_type,
    ) in database.execute(events_query).fetchall():
        if customer_id is not None and "DL" in (campaign_name or "").upper():
            interaction = next(
                label
                for keyword, label in keyword_labels
                if keyword in (event_name or "").upper()
            )
            for month in (f"{event_time:%Y-%m}", "all"):
                groups[month, campaign_type, interaction].append(
                    (event_time.date(), customer_id)
                )
    actual = campaign_reach_estimate(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for *key, count, first_date, estimate in actual:
        event_dates, customer_ids = zip(*groups[tuple(key)])
        assert (count, first_date) == (len(event_dates), min(event_dates))
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)


def test_audit_sample_returns_twenty_enabled_offers(spark, data_dir, database):
    from_clause = "FROM offer_snapshots WHERE business_date = '2025-10-31' AND offer_status = 'ENABLED'"
    population = set(
        database.execute(f"SELECT {', '.join(AUDIT_COLUMNS)} {from_clause}").fetchall()
    )
    sample = values(offer_audit_sample(spark, data_dir))
    assert len(set(sample)) == 20 and set(sample) <= population
    assert values(offer_audit_sample(spark, data_dir, seed=2)) != sample


def test_audit_sample_ignores_duplicates_and_row_order(spark):
    as_of = date(2025, 10, 31)
    rows = [
        {"business_date": as_of, "loan_offer_id": offer_id, "offer_status": "ENABLED"}
        for offer_id in "A" * 200 + "BCD"
    ]
    offers_df, reversed_df = (
        make_df(spark, "offer_snapshots", ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert values(
        sample_offers_for_audit(offers_df, as_of, 20, 1), "loan_offer_id"
    ) == list("ABCD")
    assert values(sample_offers_for_audit(offers_df, as_of, 2, 1)) == values(
        sample_offers_for_audit(reversed_df, as_of, 2, 1)
    )
    sample_counts = Counter(
        values(
            union_all(
                sample_offers_for_audit(offers_df, as_of, 2, seed) for seed in range(60)
            ),
            "loan_offer_id",
        )
    )
    assert all(18 <= sample_counts[offer_id] <= 42 for offer_id in "ABCD")
