"""Tests for whitelists, campaign categories and month definitions on hand-computed cases. All IDs are synthetic."""

from lendloom.plans.campaigns import attribution, whitelists
from lendloom.plans.takeup.definitions import takeup_by_definition
from tests.tables import make_df, values

OUTCOMES_SCHEMA = "business_date date, loan_offer_id string, customer_id string, key_date date, flag_disburse int"


def whitelist_row(
    customer, business_date="2025-08-05", step=whitelists.PASSED_STEP, **overrides
):
    defaults = {"feed": "CT", "flag_offer_upload": "Yes"}
    return {
        "customer_id": customer,
        "business_date": business_date,
        "waterfall_failure_step": step,
        **defaults,
        **overrides,
    }


def offers(spark, *rows):
    return make_df(
        spark,
        "business_date date, customer_id string, product_code string",
        [(*row, "DL08") for row in rows],
    )


def test_missing_credit_test_category_is_reported_even_if_filled_from_another_month(
    spark,
):
    whitelist_rows = [
        whitelist_row("a"),
        whitelist_row("a", "2025-07-05", category="CT 1"),
        whitelist_row("b", category="CT 1"),
    ]
    segments_df = whitelists.build_daily_segments(
        make_df(
            spark,
            "whitelist_history",
            [*whitelist_rows, whitelist_row("b", "2025-07-05")],
        )
    )
    offers_df = offers(spark, ("2025-08-31", "a"), ("2025-08-31", "b"))
    mix_df = attribution.summarize_category_mix(
        attribution.with_campaign(offers_df, segments_df)
    )
    assert values(
        mix_df, "campaign_category", "customers", "customers_without_category"
    ) == [("CT 1", 2, 1)]


def test_waterfall_counts_each_customer_at_their_lowest_step(spark):
    steps = {
        "a": ["99. Passed", "03. Age", "03. Age"],
        "b": ["10.Debt"],
        "c": ["99."],
        "d": ["99.", "1. Odd", " 02."],
    }
    whitelist_rows = [
        whitelist_row(customer, step=step)
        for customer in steps
        for step in steps[customer]
    ] + [whitelist_row(None)]
    offers_df = offers(
        spark,
        ("2025-08-31", "a"),
        ("2025-08-31", "a"),
        ("2025-07-31", "b"),
        ("2025-08-31", "c"),
    )
    waterfall_df = whitelists.build_underwriting_waterfall(
        make_df(spark, "whitelist_history", whitelist_rows), offers_df
    ).drop("business_date", "feed")
    assert values(waterfall_df) == [
        (3, 1, 4, 25, 1),
        (10, 1, 3, 100 / 3, 0),
        (99, 2, 2, None, 1),
    ]


def test_distinct_customers_are_counted_per_month_definition(spark):
    outcomes = [
        ("2025-01-31", "A", "a", "2025-01-10", 0),
        ("2025-02-28", "A", "a", "2025-01-10", 1),
        ("2025-02-28", "B", "b", "2025-02-10", 0),
    ]
    snapshots = [
        {
            "business_date": "2025-02-28",
            "loan_offer_id": "A",
            "agreement_agreed_at": "2025-03-01",
        }
    ] * 2
    assert values(
        takeup_by_definition(
            make_df(spark, OUTCOMES_SCHEMA, outcomes),
            make_df(spark, "offer_snapshots", snapshots),
        )
    ) == [
        ("agreement", "2025-03", 1, 1, 1, 100),
        ("all", None, 3, 2, 1, 50),
        ("effective", "2025-01", 2, 1, 1, 100),
        ("effective", "2025-02", 1, 1, 0, 0),
        ("same month", None, 0, 0, 0, None),
        ("snapshot", "2025-01", 1, 1, 0, 0),
        ("snapshot", "2025-02", 2, 2, 1, 50),
    ]
