"""Tests for the offer, campaign and score reports, using hand-computed boundary cases."""

import math
from datetime import date

from pytest import approx

from lendloom.defaults import AS_OF_DATE
from lendloom.plans.campaigns import attribution, whitelists
from lendloom.plans.eligibility import features, panel, performance
from lendloom.plans.eligibility.bridge import link_by_national_id
from lendloom.plans.models import feeds
from lendloom.plans.offers import diagnostics, snapshot
from lendloom.plans.scores import validation
from tests.tables import make_df, raw_rows, values

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)
PANEL_SCHEMA = "business_date date, customer_id string, created_date date, is_carry_over_offer int, flag_takeup int"
SCORES_SCHEMA = "customer_id string, period date, propensity_score_bin int"


def offers(spark, columns: str, rows):
    defaults = {
        "business_date": MARCH,
        "customer_id": "01",
        "offer_status": "ENABLED",
        "expires_at": "2025-04-15",
    }
    return raw_rows(spark, "offer_snapshots", columns, rows, **defaults)


def test_selects_latest_created_and_latest_renewed_offer_per_month(spark):
    rows = [
        ("first of month", "2025-03-01", "2025-03-30"),
        ("latest created", "2025-03-02", None),
        ("renewed", "2025-02-27 23:59", "2025-03-01"),
        ("renewed, older", "2025-01-05", "2025-03-20"),
        ("untouched", "2025-02-28 23:59", "2025-02-28 23:59"),
    ]
    result = snapshot.get_created_or_renewed_offers(
        offers(spark, "loan_offer_id created_at updated_at", rows), AS_OF_DATE
    )
    assert values(result, "loan_offer_id", "source") == [
        ("latest created", "new"),
        ("renewed", "carry over"),
    ]


def test_offer_continuity_requires_same_product_in_previous_month(spark):
    rows = [
        ("2024-12-31", "A", "2024-12-01"),
        (JANUARY, "A", "2025-01-01"),
        (FEBRUARY, "A", "2025-01-01"),
        (FEBRUARY, "B", "2025-02-01"),
        (MARCH, "A", "2025-01-01"),
        (MARCH, "B", None),
        (APRIL, "A", "2025-01-01"),
    ]
    result = snapshot.build_continuity_flags(
        offers(spark, "business_date product_code created_at", rows), AS_OF_DATE
    )
    assert values(
        result, "business_date", "product_code", "previous_date", "is_new_offer"
    ) == [
        (JANUARY, "A", None, 1),
        (FEBRUARY, "A", JANUARY, 0),
        (MARCH, "B", None, 1),
        (APRIL, "A", FEBRUARY, 1),
    ]


def test_cohort_sizes_include_ties_and_exclude_duplicates_and_ended_offers(spark):
    rows = [
        *[
            ("01", offer_id, "2025-03-01", None, "2025-04-01", "EXPIRED")
            for offer_id in "AAB"
        ],
        ("02", "C", "2025-02-28", "2025-03-01", "2025-03-01", "ENABLED"),
        ("03", "D", "2025-02-01", "2025-02-28", "2025-04-01", "ENABLED"),
        ("04", "E", None, "2025-03-05", "2025-04-01", "ENABLED"),
        ("05", "F", "2025-01-01", None, "2025-02-28 23:59", "ENABLED"),
        ("06", "G", "2025-03-01", None, "2025-04-01", "BLOCKED"),
    ]
    offers_df = offers(
        spark,
        "customer_id loan_offer_id created_at updated_at expires_at offer_status",
        rows,
    )
    assert values(snapshot.compute_cohort_sizes(offers_df)) == [(MARCH, 5, 4, 3, 2, 1)]


def test_agreement_gaps_include_null_group_for_offers_without_agreement(spark):
    rows = [
        ("A", "01", "2025-02-28 23:59"),
        ("B", "01", "2025-04-01"),
        *[("C", "01", None)] * 2,
        ("D", None, None),
    ]
    assert values(
        diagnostics.summarize_agreement_gaps(
            offers(spark, "loan_offer_id customer_id agreement_agreed_at", rows)
        )
    ) == [
        ("2025-03", None, None, 2, 1, 50.0),
        ("2025-03", "2025-02", 31, 1, 1, 25.0),
        ("2025-03", "2025-04", -1, 1, 1, 25.0),
    ]


def test_creation_day_summary_uses_tenure_of_app_customers_only(spark):
    rows = [
        *[("A", "01", "2025-03-05")] * 2,
        ("B", "01", "2025-03-05 23:59"),
        ("C", "02", "2025-03-05"),
    ]
    customer_rows = [("01", "LFS", "2025-03-01"), ("02", "LP", "2020-01-01")]
    customers_df = raw_rows(
        spark,
        "customer_snapshots",
        "customer_id customer_source customer_start_date",
        customer_rows,
        business_date=MARCH,
    )
    result = diagnostics.summarize_by_creation_day(
        offers(spark, "loan_offer_id customer_id created_at", rows), customers_df, MARCH
    )
    assert values(result) == [
        (date(2025, 3, 5), 3, 2, 1, date(2025, 3, 1), date(2025, 3, 1))
    ]


def test_offer_history_does_not_leak_current_row_label(spark):
    rows = [
        (JANUARY, "01", None, 0, 0),
        (FEBRUARY, "01", "2025-02-20", 0, 1),
        (APRIL, "01", "2025-02-10", 1, 0),
    ]
    scores = [
        ("01", "2025-02-01", 3),
        ("01", FEBRUARY, 2),
        ("01", MARCH, 9),
        ("01", APRIL, 1),
    ]
    assert values(
        features.build_offer_history(
            make_df(spark, PANEL_SCHEMA, rows), make_df(spark, SCORES_SCHEMA, scores)
        )
    ) == [
        (JANUARY, "01", 1, 0, 0.0, None, None, None, None),
        (FEBRUARY, "01", 2, 1, 0.5, 8, 3, None, None),
        (APRIL, "01", 3, 1, 1 / 3, 79, 1, 3, -2),
    ]


def test_takeup_definitions_differ_at_window_boundaries(spark):
    start_dates = {
        "1": "2025-02-10",
        "2": "2025-02-11",
        "3": "2025-03-10",
        "4": "2025-03-11",
        "5": None,
    }
    agreed_offers = [
        (person_id, "2025-02-10 09:00", "2025-02-10 09:00", "2025-03-10")
        for person_id in start_dates
    ]
    agreed_offers += [("6", "2025-02-10 09:00", "2025-02-10 08:59", "2025-03-10")]
    customer_rows = [
        row
        for person_id in "123456"
        for row in [(person_id, person_id, "LFS"), (f"L{person_id}", person_id, "LP")]
    ]
    facility_rows = [
        (MARCH, f"L{person_id}", person_id, "FDL", start)
        for person_id, start in start_dates.items()
        if start
    ]
    link = link_by_national_id(
        raw_rows(
            spark,
            "customer_snapshots",
            "customer_id id_number customer_source",
            customer_rows,
            business_date=MARCH,
        ),
        raw_rows(
            spark,
            "facility_snapshots",
            "business_date cif facility_reference facility_type start_date",
            facility_rows,
        ),
    )
    offers_df = offers(
        spark, "customer_id created_at agreement_agreed_at expires_at", agreed_offers
    )
    trace_df = panel.trace_agreed_offers(offers_df, link)
    flag_columns = ["takeup_inclusive", "takeup_plus_one", "takeup_same_month"]
    assert values(trace_df, "customer_id", "flag_disburse", *flag_columns) == [
        ("1", 1, 1, 0, 0),
        ("2", 1, 1, 1, 1),
        ("3", 1, 1, 1, 0),
        ("4", 1, 0, 0, 0),
        ("5", 0, 0, 0, 0),
    ]
    assert values(panel.summarize_trace(trace_df)) == [(MARCH, 5, 4, 3, 2, 1, 80.0)]


def test_takeup_by_balance_uses_previous_month_end_balance(spark):
    panel_rows = [
        (MARCH, customer_id, None, 0, int(customer_id == "01"))
        for customer_id in ("01", "02", "03", "04")
    ]
    customer_rows = [
        (FEBRUARY, "01", "low", 10),
        (FEBRUARY, "02", "low", 15),
        (FEBRUARY, "03", "low", None),
    ]
    columns = "business_date customer_id balance_tier_description total_balance"
    customers_df = raw_rows(
        spark,
        "customer_snapshots",
        columns,
        [*customer_rows, (MARCH, "04", "high", 99)],
    )
    assert values(
        performance.summarize_takeup_by_balance(
            make_df(spark, PANEL_SCHEMA, panel_rows), customers_df
        )
    ) == [
        (0, None, None, 1, 0, 0.0, None),
        (0, "low", None, 3, 1, 100 / 3, 12.5),
    ]


def test_whitelist_profile_and_duplicate_listings(spark):
    passed_step = whitelists.PASSED_STEP
    rows = [
        ("2024-12-31", "BAU", "01", passed_step, "Yes"),
        *[("2025-01-01", "BAU", "01", passed_step, "Yes")] * 2,
        ("2025-01-01", "BAU", "02", passed_step, "Yes"),
        ("2025-01-31", "CT", "02", passed_step, "Yes"),
        ("2025-01-31", "CT", "01", passed_step, "yes"),
        ("2025-01-31", "CT", None, "1. Age", "Yes"),
        ("2025-02-01", "CT", "01", passed_step, "Yes"),
    ]
    columns = "business_date feed customer_id waterfall_failure_step flag_offer_upload"
    whitelist_df = raw_rows(spark, "whitelist_history", columns, rows)
    assert values(whitelists.profile_feeds(whitelist_df)) == [
        ("BAU", "2025-01", 3, 2, 3, 3, 3),
        ("CT", "2025-01", 3, 2, 2, 2, 1),
        ("CT", "2025-02", 1, 1, 1, 1, 1),
    ]
    assert values(whitelists.find_duplicate_listings(whitelist_df)) == [
        ("01", "2025-01", 2, 1, ["BAU"], False),
        ("02", "2025-01", 2, 2, ["BAU", "CT"], True),
    ]


def test_unknown_segment_alert_triggers_above_20_percent_of_offers(spark):
    matched_rows = [
        (day, "BAU", str(offset), offset)
        for day in (JANUARY, FEBRUARY)
        for offset in (0, -1, 1, -2)
    ]
    rows = [
        *matched_rows,
        (JANUARY, "Unknown", "9", None),
        *[(FEBRUARY, "Unknown", "9", None)] * 2,
    ]
    schema = "business_date date, campaign_segment string, customer_id string, matched_offset int"
    assert values(attribution.summarize_campaign_mix(make_df(spark, schema, rows))) == [
        (JANUARY, "BAU", 4, 4, 80.0, 1, 1, 1, 1, 0, False),
        (JANUARY, "Unknown", 1, 1, 20.0, 0, 0, 0, 0, 1, False),
        (FEBRUARY, "BAU", 4, 4, 80.0, 1, 1, 1, 1, 0, False),
        (FEBRUARY, "Unknown", 2, 1, 20.0, 0, 0, 0, 0, 1, True),
    ]


def test_psi_uses_development_feed_as_baseline(spark):
    bins = {
        "new_dev": [0, 1, 1.5, 10],
        "new_oot": [1, 0],
        "new_oct": [0, 0, 1],
        "new_nov": [0],
        "carry_oct": [0],
    }
    feeds_df = raw_rows(
        spark,
        "propensity_feeds",
        "feed scores_bin",
        [(feed, score_bin) for feed in bins for score_bin in bins[feed]],
    )
    psi_with_empty_bin = 0.5 * math.log(2) + 0.4999 * math.log(5000)
    assert values(feeds.compute_psi(feeds_df)) == [
        ("new_nov", 1, 2, approx(psi_with_empty_bin), True),
        ("new_oct", 3, 2, approx(math.log(2) / 6), False),
        ("new_oot", 2, 2, 0.0, False),
    ]


def test_takeup_monotonicity_requires_strict_increase_over_previous_populated_bin(
    spark,
):
    rows = [
        (0, "1", 0),
        (3, "1", 1),
        (3, "1", 1),
        (3, "2", None),
        (4, "1", 0),
        (4, "2", 1),
        (None, "3", 1),
    ]
    schema = (
        "source string, propensity_score_bin int, customer_id string, flag_takeup int"
    )
    assert values(
        validation.check_takeup_monotonicity(
            make_df(spark, schema, [("new", *row) for row in rows])
        )
    ) == [
        ("new", 0, 1, 0, 0.0, None, None),
        ("new", 3, 2, 1, 50.0, 0.0, True),
        ("new", 4, 2, 1, 50.0, 50.0, False),
    ]


def test_score_distribution_is_normalized_per_model_iteration(spark):
    rows = [
        ("1", JANUARY, 0, "a"),
        *[("1", MARCH, 0, "a")] * 2,
        ("1", APRIL, None, "a"),
        ("1", APRIL, 0, "b"),
    ]
    assert values(
        validation.compute_iteration_distribution(
            make_df(spark, f"{SCORES_SCHEMA}, model_iteration string", rows)
        )
    ) == [
        ("a", None, 1, APRIL, APRIL, 25.0),
        ("a", 0, 3, JANUARY, MARCH, 75.0),
        ("b", 0, 1, APRIL, APRIL, 100.0),
    ]
