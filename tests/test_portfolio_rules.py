"""Tests for loan portfolio and collection call rules, using hand-computed cases. All IDs are synthetic."""

from datetime import date

from lendloom.plans.collection import outcomes, strategy
from lendloom.plans.credit import portfolio, vintages
from tests.tables import make_df, values

POPULATION_SCHEMA = (
    "deal_reference string, due_date date, plafond decimal(18,2), cohort_month string, customer_id string,"
    " payment_outcome string"
)
JANUARY = "2025-01-31"
FEBRUARY = "2025-02-28"
MARCH = "2025-03-31"
AS_OF = date(2025, 4, 10)


def make_due_loans(spark, **amounts):
    rows = [
        {"deal_reference": loan_id, "due_date": "2025-03-10", "plafond": amount}
        for loan_id, amount in amounts.items()
    ]
    return make_df(spark, POPULATION_SCHEMA, rows)


def call(loan_id, day, status=None, collector=None):
    return {
        "card_no": loan_id,
        "call_date": day,
        "status": status,
        "collector": collector,
    }


def loan_row(loan_id, day, **overrides):
    return {
        "deal_reference": loan_id,
        "business_date": day,
        "facility_reference": "F",
        **overrides,
    }


def facility_row(day, facility_id="F", **overrides):
    return {
        "facility_reference": facility_id,
        "business_date": day,
        "facility_type": "FDL",
        **overrides,
    }


def test_call_on_due_date_counts_as_after_due(spark):
    calls = [
        call("a", "2025-03-09", "No Answer", "x"),
        *[call("a", "2025-03-10", "Pickup", "x")] * 2,
        call("a", "2026-03-10", "WA - Sent", "y"),
        call("a", "2025-03-11", "pickup"),
        call("a", "10/03/2025", "Pickup"),
    ]
    assert values(
        strategy.build_due_date_counters(
            make_due_loans(spark, a=1, b=1), make_df(spark, "collection_calls", calls)
        )
    ) == [
        ("a", "after_due", 4, 0, 2, 1, 1, 2, 365),
        ("a", "before_due", 1, 1, 0, 0, 0, 1, -1),
        ("b", "after_due", 0, 0, 0, 0, 0, 0, None),
        ("b", "before_due", 0, 0, 0, 0, 0, 0, None),
    ]


def test_collector_performance_requires_at_least_100_calls_after_due(spark):
    calls = [
        call("a", "2025-03-10", collector=name)
        for name in ("x", "y", None)
        for _ in range(99)
    ]
    calls += [
        call("b", "2025-03-10", "Pickup", "x"),
        call("b", "2025-03-09", "Pickup", "y"),
        call("b", "2025-03-10"),
    ]
    result = strategy.summarize_collector_performance(
        make_due_loans(spark, a=1, b=1), make_df(spark, "collection_calls", calls)
    )
    assert values(result) == [("x", 100, 2, 1, 1)]


def test_loan_size_buckets_have_inclusive_upper_bounds(spark):
    loans_df = make_due_loans(
        spark, a=500_000, b=500_010, c=1_000_000, d=1_000_010, uncalled=1
    )
    calls = [call(loan_id, "2025-03-10") for loan_id in "aabd"] + [
        call("c", "2025-03-10", "WA - Read")
    ]
    result = strategy.compute_cost_benefit(
        loans_df,
        strategy.count_calls_after_due(
            loans_df, make_df(spark, "collection_calls", calls)
        ),
    )
    assert values(
        result, "loan_size", "contact_strategy", "loans", "collection_cost", "net_value"
    ) == [
        ("Large", "Phone Only", 1, 5000, 295_003),
        ("Medium", "Messenger Used", 1, 5000, 295_000),
        ("Medium", "Phone Only", 1, 5000, 145_003),
        ("Small", "Phone Only", 1, 10_000, 140_000),
    ]


def test_call_on_closing_date_counts_as_after_closing(spark):
    closed_fields = {"status": "CLOSED", "closed_date": "2025-02-10"}
    loans = [
        loan_row("a", MARCH, **closed_fields),
        loan_row("b", MARCH, **closed_fields),
        loan_row("c", FEBRUARY, **closed_fields),
    ]
    calls = [
        call("a", day)
        for day in ("2025-02-09", "2025-02-10", "2025-02-10", "2025-02-11")
    ]
    calls_df = make_df(spark, "collection_calls", calls)
    result = strategy.count_call_days_around_closing(
        make_df(spark, "loan_snapshots", loans), calls_df
    )
    assert values(result.drop("closed_date", "close_reason")) == [
        ("a", 3, 1, 2),
        ("b", 0, 0, 0),
    ]


def test_recovery_summary_divides_loans_by_customers_and_rounds_half_up(spark):
    loans = [
        ("a", "Paid", 1),
        ("a", "Paid", 4),
        (None, "Paid", None),
        ("b", "Delinquent", 2.49),
        ("b", "Unknown", 9),
    ]
    rows = [
        {"customer_id": customer_id, "payment_outcome": outcome, "plafond": amount}
        for customer_id, outcome, amount in loans
    ]
    assert values(
        outcomes.summarize_recovery_by_cohort(make_df(spark, POPULATION_SCHEMA, rows))
    ) == [(None, 2, 3, 1, 150, 3, 2)]


def test_default_starts_above_30_dpd_and_arrears_buckets_have_inclusive_upper_bounds(
    spark,
):
    vintage_fields = {"start_date": "2025-01-05", "mob": 2}
    rows = [
        loan_row("a", MARCH, status="ACTIVE", days_past_due=dpd, **vintage_fields)
        for dpd in (None, 0, 1, 30, 31, 60, 61)
    ]
    rows += [
        loan_row(
            "b",
            MARCH,
            status="CLOSED",
            close_reason="WO",
            days_past_due=99,
            **vintage_fields,
        )
    ]
    loans_df = make_df(
        spark, "loan_snapshots", [*rows, loan_row("c", "2025-03-15", **vintage_fields)]
    )
    assert values(portfolio.build_vintage_curves(loans_df)) == [
        ("2025-01", 2, 8, 7, 0, 1, 4, 0.5)
    ]
    assert values(
        portfolio.compute_arrears_distribution(loans_df).drop("business_date")
    ) == [(7, 1, 2, 2, 1)]


def test_portfolio_is_unhealthy_when_non_performing_share_reaches_5_percent(spark):
    exposures = [
        ("DL06", -95, 2),
        ("DL06", -5, 3),
        ("DL08", -96, None),
        ("DL08", -4, 5),
        ("DL09", 0, 4),
    ]
    rows = [
        facility_row(
            MARCH,
            str(i),
            deal_type=product,
            outstanding=balance,
            collectability=grade,
            impairment_drawn=1,
        )
        for i, (product, balance, grade) in enumerate(exposures)
    ]
    facilities_df = make_df(
        spark,
        "facility_snapshots",
        [*rows, rows[1], facility_row(JANUARY, deal_type="DL06")],
    )
    assert values(
        portfolio.compute_non_performing_share(facilities_df).drop("business_date")
    ) == [
        ("DL06", 100, 5, 2, 5, 40, False),
        ("DL08", 100, 4, 2, 4, 50, True),
        ("DL09", 0, 0, 1, None, None, None),
    ]
    profile_df = portfolio.build_product_profile(facilities_df)
    assert values(profile_df, "facilities", "drawn_facilities", "avg_outstanding") == [
        (1, 0, 0),
        (2, 2, 50),
        (2, 2, 50),
    ]


def test_ever_dpd_requires_exceeding_threshold_on_report_date_and_persists_after_closing(
    spark,
):
    history = [
        (JANUARY, 3, -90),
        ("2025-02-15", 99, -85),
        (FEBRUARY, 7, None),
        (MARCH, 8, -70),
        (AS_OF, 0, 0),
    ]
    rows = [
        loan_row("a", day, days_past_due=dpd, outstanding_balance=balance)
        for day, dpd, balance in history
    ]
    result = vintages.with_threshold_crossings(
        make_df(spark, "loan_snapshots", rows), AS_OF
    )
    columns = [
        "balance_xdpd_ever",
        "acct_3dpd_ever",
        "balance_3dpd_ever",
        "balance_7dpd_ever",
        "acct_10dpd_ever",
    ]
    assert [row[1:] for row in values(result, "business_date", *columns)] == [
        (90, 0, 0, 0, 0),
        (90, 1, 0, 0, 0),
        (90, 1, 0, 70, 0),
        (90, 1, 0, 70, 0),
    ]


def test_classifies_new_and_repeat_borrowers_under_all_three_definitions(spark):
    start_dates = {
        "a": "2025-01-20",
        "b": "2025-01-31",
        "c": "2025-02-19",
        "d": "2025-02-20",
        "e": None,
    }
    rows = [
        loan_row(loan_id, MARCH, start_date=day, facility_start_date="2025-01-01")
        for loan_id, day in start_dates.items()
    ]
    rows.append(
        loan_row(
            "f",
            MARCH,
            start_date="2025-01-02",
            facility_start_date="2025-01-01",
            facility_reference="G",
        )
    )
    facilities_df = make_df(
        spark,
        "facility_snapshots",
        [*[facility_row(MARCH, cif="1")] * 2, facility_row(JANUARY, "G", cif="1")],
    )
    vintages_df = vintages.loan_vintages(
        make_df(spark, "loan_snapshots", rows), facilities_df, AS_OF
    )
    assert values(vintages_df, "deal_reference", *vintages_df.columns[-3:]) == [
        ("a", "NEW", "NEW", "NEW"),
        ("b", "NEW", "REPEAT", "NEW"),
        ("c", "NEW", "REPEAT", "REPEAT"),
        ("d", "REPEAT", "REPEAT", "REPEAT"),
        ("e", None, None, None),
        ("f", None, None, "NEW"),
    ]


def test_facility_detail_prefers_facility_product_and_counts_written_off_loans_once(
    spark,
):
    write_off_fields = {"close_reason": "WO", "deal_type": "DL09"}
    loans = [
        loan_row(
            "a",
            FEBRUARY,
            closed_date="2025-02-01",
            recovery_amount=0,
            **write_off_fields,
        ),
        loan_row("a", AS_OF, closed_date="2025-04-01", **write_off_fields),
        loan_row(
            "b", FEBRUARY, deal_type="DL06", days_past_due=10, outstanding_balance=-5
        ),
        loan_row("b", MARCH, deal_type="DL06", recovery_amount=-1),
        loan_row("c", AS_OF, closed_date="2025-04-02", **write_off_fields),
    ]
    rows = [
        facility_row(JANUARY, deal_type="DL08"),
        facility_row(FEBRUARY),
        facility_row(MARCH),
    ]
    facilities_df = make_df(spark, "facility_snapshots", rows)
    detail_df = vintages.build_facility_detail(
        facilities_df, make_df(spark, "loan_snapshots", loans), AS_OF
    )
    columns = [
        "deal_type",
        "wo_loans_ever",
        "is_recovery",
        "balance_3dpd_ever",
        "balance_10dpd_ever",
    ]
    assert [row[1:] for row in values(detail_df, "business_date", *columns)] == [
        ("DL08", 2, 0, 0, 0),
        ("DL09", 2, 1, 5, 0),
        ("DL06", 2, 0, 5, 0),
    ]
