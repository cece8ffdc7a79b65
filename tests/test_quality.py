"""Tests for data quality checks on raw tables. All IDs are synthetic."""

from datetime import date

from lendloom.plans.quality import jobs
from tests.tables import append_to_warehouse, values


def test_key_audit_distinguishes_duplicates_from_conflicts(spark, raw):
    offer = {"business_date": "2025-01-31", "loan_offer_id": "A"}
    loan = {"business_date": "2025-01-31", "deal_reference": "1"}
    append_to_warehouse(
        raw,
        offer_snapshots=[offer, offer],
        loan_snapshots=[{**loan, "status": "X"}, {**loan, "deal_type": "X"}],
        notifications=[{"customer_id": "01"}],
    )
    violations_df = jobs.warehouse_key_audit(spark, raw).filter("verdict <> 'unique'")
    assert values(
        violations_df, "table_name", "null_key_rows", "conflicting_keys", "verdict"
    ) == [
        ("loan_snapshots", 0, 1, "failed"),
        ("notifications", 1, 0, "failed"),
        ("offer_snapshots", 0, 0, "repeats"),
    ]


def test_calendar_reports_missing_month_ends_between_and_after_snapshots(spark, raw):
    append_to_warehouse(
        raw,
        loan_snapshots=[{"business_date": day} for day in ("2025-01-31", "2025-03-15")],
    )
    calendar_df = jobs.warehouse_snapshot_calendar(spark, raw, as_of=date(2025, 5, 30))
    assert values(
        calendar_df.filter("table_name = 'loan_snapshots'").drop("table_name")
    ) == [
        (date(2025, 1, 31), 1, None),
        (date(2025, 2, 28), 0, -100),
        (date(2025, 3, 15), 1, None),
        (date(2025, 3, 31), 0, -100),
        (date(2025, 4, 30), 0, None),
    ]
    never_loaded_df = calendar_df.filter("table_name = 'offer_snapshots'")
    assert values(never_loaded_df, "snapshot_date", "row_count") == [
        (date(2025, 4, 30), 0)
    ]
