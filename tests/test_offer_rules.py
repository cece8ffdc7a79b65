"""Tests for offer, campaign, score and take-up rules, using hand-computed cases. All IDs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from lendloom.defaults import AS_OF_DATE
from lendloom.operators.checks import DataQualityError
from lendloom.plans.campaigns.attribution import with_campaign
from lendloom.plans.campaigns.whitelists import PASSED_STEP, build_daily_segments
from lendloom.plans.eligibility.jobs import (
    eligible_offer_panel,
    propensity_training_set,
)
from lendloom.plans.offers.rules import TakeupWindow, key_date, took_up
from lendloom.plans.offers.snapshot import build_base_snapshot, with_demographics
from lendloom.plans.scores.consolidation import ScoreFeed
from lendloom.plans.scores.jobs import propensity_score_consolidation
from lendloom.plans.takeup.cube import aggregate_takeup
from lendloom.plans.takeup.disbursements import (
    aggregate_disbursements,
    with_disbursement,
)
from lendloom.plans.takeup.measures import roll_up
from tests.tables import append_to_warehouse, make_df, values


def offer(offer_id, customer_id="01", **overrides):
    return {
        "business_date": "2025-05-31",
        "loan_offer_id": offer_id,
        "customer_id": customer_id,
        "offer_status": "ENABLED",
        "created_at": "2025-05-05",
        "expires_at": "2025-06-05",
        **overrides,
    }


def whitelist_row(customer_id, feed, business_date="2025-05-02", step=PASSED_STEP):
    return {
        "business_date": business_date,
        "customer_id": customer_id,
        "feed": feed,
        "waterfall_failure_step": step,
        "flag_offer_upload": "Yes",
    }


def customer_rows(id_number, *business_dates):
    """Return a person's app record ('0<id_number>') and lending record ('9<id_number>') for each business date."""
    return [
        {
            "business_date": day,
            "customer_id": f"{prefix}{id_number}",
            "customer_source": source,
            "id_number": id_number,
        }
        for day in business_dates
        for prefix, source in (("0", "LFS"), ("9", "LP"))
    ]


def facility_row(cif, business_date, start_date):
    return {
        "business_date": business_date,
        "facility_reference": cif,
        "cif": cif,
        "facility_type": "FDL",
        "start_date": start_date,
    }


def make_base_snapshot(spark, *offers, as_of=AS_OF_DATE):
    return build_base_snapshot(make_df(spark, "offer_snapshots", offers), as_of)


def test_base_snapshot_keeps_ties_and_removes_duplicates(spark):
    offers = [
        offer("A"),
        offer("A"),
        offer("B"),
        offer("older", created_at="2025-04-05"),
    ]
    offers += [offer("expired", created_at="2025-05-20", expires_at="2025-04-30")]
    offers += [
        offer("carried", "02", created_at="2025-04-30"),
        offer("undated", "03", created_at=None),
    ]
    result = values(make_base_snapshot(spark, *offers), "loan_offer_id", "source")
    assert result == [
        ("A", "new"),
        ("B", "new"),
        ("carried", "carry over"),
        ("undated", "new"),
    ]


def test_as_of_date_determines_report_dates(spark):
    offers = [
        offer("A", business_date=day)
        for day in ("2025-04-30", "2025-05-15", "2025-05-31")
    ]
    result = values(
        make_base_snapshot(spark, *offers, as_of=date(2025, 5, 15)), "business_date"
    )
    assert result == [date(2025, 4, 30), date(2025, 5, 15)]


def test_key_date_of_renewed_offer_is_one_month_before_expiry(spark):
    rows = [
        ("2025-01-02", "2025-02-28"),
        ("2025-01-02", "2025-03-31"),
        (None, "2024-03-30"),
    ]
    result = make_df(spark, "created date, expires date", rows).select(
        key_date("created", "expires").alias("day")
    )
    assert values(result, "day") == [
        date(2024, 2, 29),
        date(2025, 1, 2),
        date(2025, 2, 28),
    ]


def test_demographics_use_birth_year_for_age_and_drop_unmatched_offers(spark):
    customers = [
        {
            "business_date": "2025-05-31",
            "customer_id": "01",
            "date_of_birth": "2004-12-31",
        }
    ]
    offers_df = make_base_snapshot(spark, offer("A"), offer("B", "02"))
    result = with_demographics(
        offers_df, make_df(spark, "customer_snapshots", customers), AS_OF_DATE
    )
    assert values(result, "loan_offer_id", "age", "age_tier") == [("A", 21, "21-25")]


def test_credit_test_segment_takes_precedence_unless_customer_was_rejected(spark):
    listings = [
        whitelist_row("01", "BAU"),
        whitelist_row("01", "CT"),
        whitelist_row("02", "BAU"),
        whitelist_row("02", "CT", step="01. No"),
    ]
    result = build_daily_segments(make_df(spark, "whitelist_history", listings))
    assert values(result, "customer_id", "campaign_segment") == [
        ("01", "CT"),
        ("02", "BAU"),
    ]


def test_attribution_prefers_previous_month_then_next_month_then_product(spark):
    listings = [
        whitelist_row("01", "Weekly", "2025-04-01"),
        whitelist_row("01", "BAU", "2025-06-01"),
    ]
    listings += [whitelist_row("02", "BAU", "2025-02-28")]
    offers_df = make_base_snapshot(
        spark, offer("A"), offer("B", "02", product_code="DL09"), offer("C", "03")
    )
    result = with_campaign(
        offers_df, build_daily_segments(make_df(spark, "whitelist_history", listings))
    )
    expected = [("A", "Weekly", -1), ("B", "Open Market", None), ("C", "Unknown", None)]
    assert (
        values(result, "loan_offer_id", "campaign_segment", "matched_offset")
        == expected
    )


def test_disbursement_join_does_not_fan_out_offers(spark):
    defaults = {
        "business_date": "2025-06-30",
        "mob": 0,
        "deal_type": "DL08",
        "plafond": 50.25,
        "plafond_facility": 100,
    }
    disbursements = [("01", f"2025-05-{day:02d}") for day in (5, 6, 6, 20)] + [
        ("02", "2025-06-01")
    ]
    loans = [
        {
            **defaults,
            "deal_reference": str(i),
            "lfs_customer_id": customer_id,
            "facility_start_date": day,
        }
        for i, (customer_id, day) in enumerate(disbursements)
    ]
    offers_df = make_base_snapshot(spark, offer("A"), offer("B", "02"))
    result = with_disbursement(
        offers_df, aggregate_disbursements(make_df(spark, "loan_snapshots", loans))
    )
    expected = [("A", 1, date(2025, 5, 6), Decimal("1.01")), ("B", 0, None, None)]
    assert (
        values(
            result,
            "loan_offer_id",
            "flag_disburse",
            "facility_start_date",
            "util_first",
        )
        == expected
    )


def test_roll_up_sums_cells_while_direct_aggregation_counts_distinct_customers(spark):
    schema = "month string, product string, customer_id string, limit_offer decimal(18,2), flag_disburse int"
    outcomes_df = make_df(
        spark,
        schema,
        [
            ("May", "a", "01", 10, 1),
            ("May", "b", "01", 30, 0),
            ("May", "b", "02", None, 0),
        ],
    )
    measures = ["total_customers", "take_up_rate_pct_by_limit"]
    rollup_df = roll_up(
        aggregate_takeup(outcomes_df, ["month", "product"]),
        ["month"],
        [*measures, "avg_disbursed_per_customer"],
    )
    assert values(rollup_df) == [(0, None, 3, 25, 10), (1, "May", 3, 25, 10)]
    assert values(aggregate_takeup(outcomes_df, ["month"]), *measures) == [(2, 25)]


@pytest.mark.parametrize(
    ("window", "days"),
    [("inclusive", [5, 6, 32, 36]), ("plus_one", [6, 32, 36]), ("same_month", [6])],
)
def test_takeup_windows(spark, window, days):
    df = make_df(
        spark, "day int", [(day,) for day in (4, 5, 6, 32, 36, 37, None)]
    ).selectExpr(
        "day",
        "DATE '2025-04-30' + day AS start_date",
        "DATE '2025-05-05' AS created_date",
        "DATE '2025-06-05' AS expires_date",
    )
    assert values(df.filter(took_up(TakeupWindow(window))), "day") == days


def test_panel_excludes_existing_borrowers_from_all_months(spark, raw):
    may, june = "2025-05-31", "2025-06-30"
    append_to_warehouse(
        raw,
        offer_snapshots=[
            offer(person_id, f"0{person_id}", business_date=day)
            for person_id in "123"
            for day in (may, june)
        ],
        customer_snapshots=[
            row for person_id in "123" for row in customer_rows(person_id, may, june)
        ],
        facility_snapshots=[
            facility_row("91", june, "2025-06-05"),
            facility_row("92", june, "2025-06-06"),
        ],
    )
    result = values(
        eligible_offer_panel(spark, raw),
        "customer_id",
        "is_carry_over_offer",
        "flag_takeup",
    )
    assert result == [("01", 0, 0), ("01", 1, 1), ("03", 0, 0), ("03", 1, 0)]


def test_batch_repair_is_configurable(spark, raw):
    business_dates = ["2025-03-31", "2025-04-30", "2025-05-31"]
    offers = [
        offer("A", business_date=day, created_at="2025-03-26") for day in business_dates
    ]
    append_to_warehouse(
        raw,
        offer_snapshots=offers,
        customer_snapshots=customer_rows("1", *business_dates),
    )
    repaired = values(eligible_offer_panel(spark, raw), "business_date", "created_date")
    assert repaired == [(date(2025, 4, 30), date(2025, 4, 5))]
    assert (
        values(eligible_offer_panel(spark, raw, repairs=[]), "created_date")
        == [date(2025, 3, 26)] * 3
    )


def test_training_feature_cutoff_is_previous_month_end(spark, raw):
    account = {
        "customer_id": "01",
        "source_table": "CORE",
        "account_type": "Main Account",
    }
    balances = {
        "2025-01-31": 999,
        "2025-02-28": 10,
        "2025-03-15": 999,
        "2025-04-30": 30,
        "2025-05-31": 999,
    }
    bill = {
        "customer_id": "01",
        "transaction_status": "SUCCEED",
        "transaction_category": "BILL",
    }
    append_to_warehouse(
        raw,
        offer_snapshots=[
            offer("A"),
            offer("B", business_date="2025-06-30", created_at="2025-06-01"),
        ],
        customer_snapshots=customer_rows("1", "2025-04-30", "2025-05-31", "2025-06-30"),
        account_balances=[
            {**account, "full_date": day, "total_balance": balance}
            for day, balance in balances.items()
        ],
        bank_transactions=[
            {**bill, "transaction_datetime": day}
            for day in ("2025-01-31", "2025-04-28", "2025-05-01")
        ],
    )
    training_df = propensity_training_set(spark, raw, months=[date(2025, 5, 1)])
    assert values(
        training_df,
        "balance_avg_3m",
        "balance_ratio",
        "bill_count_3m",
        "days_since_bill",
    ) == [(20, 1.5, 1, 2)]


def test_score_feeds_are_configurable_and_malformed_keys_are_quarantined(
    spark, raw, output, store
):
    # Synthetic malformed keys.
    keys = ["007||2025-01-31|extra", None, "007|1", "|1|2025-01-31", "007|1|2025-02-30"]
    rows = [
        {"feed": feed, "primary_key": key, "scores": 0.5}
        for feed in ("new_dec", "new_oct")
        for key in keys
    ]
    options = {"output": output, "feeds": [ScoreFeed("new_dec", "new", "iter9")]}
    data_dir = append_to_warehouse(raw, propensity_feeds=rows)

    with pytest.raises(DataQualityError, match="21 score months"):
        propensity_score_consolidation(spark, data_dir, strict=True, **options)
    assert store.current("propensity_scores") is None

    scores_df = propensity_score_consolidation(spark, data_dir, **options)
    assert values(scores_df) == [
        ("007", "", date(2025, 1, 31), "new", "iter9", "production", None, 0.5, None)
    ]
    reject_reasons = values(store.read("propensity_rejects"), "reason")
    assert reject_reasons == [
        "no customer",
        "no key",
        "too few pieces",
        "unreadable period",
    ]
