"""Tests for collections and credit quality against hand-computed results. All IDs are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendloom.plans.collection import jobs as collection
from lendloom.plans.contacts.jobs import call_log_anomalies
from lendloom.plans.credit import jobs as credit
from lendloom.streaming.aggregates import contact_volumes
from tests.tables import append_to_warehouse, make_df, values


def loan_rows(loan_id, customer_id="01", late=(1, 0)):
    """Build snapshots of a loan opened on 5 January and due on the 31st, with mid- and late-February delinquency flags."""
    terms = {
        "deal_reference": loan_id,
        "lfs_customer_id": customer_id,
        "deal_type": "DL08",
        "start_date": "2025-01-05",
        "facility_start_date": "2025-01-05",
        "first_due_date": "2025-01-31",
    }
    outcomes = zip(["2025-02-15", "2025-02-28"], late)
    mob1_rows = [
        {**terms, "business_date": day, "mob": 1, "acct_3dpd_max": flag}
        for day, flag in outcomes
    ]
    return [{**terms, "business_date": "2025-01-31", "mob": 0}, *mob1_rows]


def calls(loan_id, day, count=1, **extra_fields):
    return [
        {"card_no": loan_id, "call_date": day, "business_date": day, **extra_fields}
    ] * count


def test_unseasoned_loan_is_not_flagged_bad(spark, raw):
    append_to_warehouse(
        raw,
        loan_snapshots=loan_rows("1")
        + loan_rows("2", late=(0, 1))
        + loan_rows("3", late=()),
    )
    actual = values(
        collection.collection_population(spark, raw),
        "flag_bad_customer",
        "payment_outcome",
    )
    assert actual == [(0, "Unknown"), (1, "Delinquent"), (1, "Paid")]
    assert collection.collection_population(
        spark, raw, period=(date(2025, 1, 6), date(2025, 2, 1))
    ).isEmpty()


def test_call_window_ends_one_month_after_due_date(spark, raw):
    days = ["2025-01-30", "2025-01-31", "2025-02-28", "2025-03-01"]
    append_to_warehouse(
        raw,
        loan_snapshots=loan_rows("1"),
        collection_calls=[row for day in days for row in calls("1", day)],
    )
    assert values(collection.loan_call_timing(spark, raw))[0][-4:] == (-1, -1, 0, 28)
    counters = values(
        collection.loan_call_segment_counters(spark, raw),
        "segment",
        "total_calls",
        "collectors",
    )
    assert len(counters) == 7 and {("manual", 3, 0), ("pred", 0, None)} <= set(counters)


def test_latest_risk_score_is_used_even_when_null(spark, raw):
    model_scores = [("ews", "2025-01-01", 700), ("ews", "2025-01-05T23:59", None)]
    model_scores += [
        ("device", "2024-01-01", 5),
        ("device", "2024-01-01", 9),
        ("device", "2025-01-06", 99),
    ]
    score_rows = [
        {
            "customer_id": "01",
            "model_name": model,
            "scored_at": scored_at,
            "calibrated_score": score,
        }
        for model, scored_at, score in model_scores
    ]
    append_to_warehouse(raw, loan_snapshots=loan_rows("1"), risk_scores=score_rows)
    assert values(collection.loan_origination_scores(spark, raw)) == [
        ("1", None, 9, None)
    ]


def test_call_cap_applies_per_customer_across_loans(spark, raw):
    call_log = (
        calls("1", "2025-01-10", 6)
        + calls("2", "2025-01-11", 4)
        + calls("1", "2025-03-06", 2)
    )
    append_to_warehouse(
        raw,
        loan_snapshots=loan_rows("1") + loan_rows("2"),
        collection_calls=call_log + calls("1", "2025-03-07"),
    )
    assert values(collection.call_cap_breaches(spark, raw)) == [
        ("01", 12, 2, 2, date(2025, 3, 6))
    ]
    assert collection.call_cap_breaches(spark, raw, cap=12).isEmpty()


def test_high_and_low_contact_outliers_and_summary_reports(spark, raw, output, store):
    call_counts = {"low": 0, "high": 20, **dict.fromkeys("abcdefghij", 10)}
    append_to_warehouse(
        raw,
        loan_snapshots=[row for loan_id in call_counts for row in loan_rows(loan_id)],
        collection_calls=[
            row
            for loan_id, count in call_counts.items()
            for row in calls(loan_id, "2025-02-01", count)
        ],
    )
    actual = values(
        collection.contact_effort_outliers(spark, raw),
        "deal_reference",
        "contact_effort_category",
    )
    assert actual == [("high", "Very High Contact"), ("low", "Very Low Contact")]

    collection.collection_contact_summary(spark, raw, output=output)
    contact_counts = store.read("collection_contact_counts")
    assert values(
        contact_counts, "summary_rows", "loans_never_called", "detail_rows"
    ) == [(12, 1, 121)]
    assert values(store.read("collection_most_contacted"), "deal_reference") == [
        *"abcd",
        "high",
    ]


def test_call_detail_is_written_sorted_by_loan_and_date(
    spark, awkward_dir, output, store, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    collection.collection_call_detail(spark, awkward_dir, output=output)
    files = sorted(
        Path(store.current("collection_call_detail").path).glob("part-*.parquet")
    )
    sort_keys = [
        (row["deal_reference"], row["contact_date"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_outcome_cuts_are_exported_as_csv(spark, raw, output, store):
    append_to_warehouse(
        raw,
        loan_snapshots=loan_rows("1")
        + loan_rows("2")
        + loan_rows("3", "02", late=(1, 1)),
    )
    collection.collection_outcome_cuts(spark, raw, output=output)

    def read_export(name, pattern):
        (file,) = Path(store.current(name).path).glob(pattern)
        return list(csv.DictReader(file.read_text().splitlines()))

    assert sorted(
        row["loans"] for row in read_export("collection_cuts_csv", "cut=timing/*.csv")
    ) == ["1", "2"]
    matrix = read_export("collection_matrices_csv", "cut=calls/*.csv")
    assert matrix == [{"band": "0", "Paid": "1", "Delinquent": "1", "Unknown": "0"}]
    assert {
        row["metric"]: row["value"]
        for row in read_export("collection_headline_csv", "*.csv")
    }["loans"] == "3.0"


def test_volume_thresholds(spark, raw):
    call_log = calls("1", "2025-02-03", 1000) + calls("2", "2025-02-04", 1001)
    append_to_warehouse(
        raw,
        loan_snapshots=loan_rows("1") + loan_rows("2") + loan_rows("3"),
        collection_calls=call_log,
    )
    assert values(call_log_anomalies(spark, raw)) == [
        ("excessive_calls", "2", 1001),
        ("never_called", "3", 0),
    ]
    volumes = contact_volumes(
        make_df(spark, "collection_calls", call_log),
        make_df(spark, "notifications", []),
        1001,
    )
    assert values(volumes, "calls", "call_health") == [
        (1000, "ALERT: Low volume"),
        (1001, "OK"),
    ]


def test_facility_loss_is_carried_forward_after_write_off(spark, raw):
    month_ends = ["2025-01-31", "2025-02-28", "2025-03-31"]
    facility = {"facility_reference": "F", "facility_type": "FDL", "status": "CLOSED"}
    loan = {"facility_reference": "F", "deal_reference": "1"}
    written_off_loan = {
        **loan,
        "close_reason": "WO",
        "closed_date": "2025-02-10",
        "write_off_amount": -90,
        "days_past_due": 0,
    }
    loans = [
        {
            **loan,
            "business_date": "2025-01-31",
            "days_past_due": 170,
            "outstanding_balance": -100,
        }
    ]
    loans += [{**loan, "business_date": "2025-02-05", "days_past_due": 175}]
    loans += [
        {**written_off_loan, "business_date": day}
        for day in ["2025-02-15", *month_ends[1:]]
    ]
    append_to_warehouse(
        raw,
        facility_snapshots=[{**facility, "business_date": day} for day in month_ends],
        loan_snapshots=loans,
    )
    panel = credit.cost_of_credit_panel(spark, raw)
    actual = values(
        panel,
        "business_date",
        "status_final",
        "wo_loans",
        "days_past_due_max",
        "balance_30dpd",
    )
    assert [row[1:] for row in actual] == [
        ("INACTIVE", 0, 170, 100),
        ("WO", 1, 175, 90),
        ("WO", 0, 175, 90),
    ]


def test_projection_compounds_monthly_flow_rates(spark, raw):
    history = [("1", "2025-01-31", "ACTIVE", 0), ("1", "2025-02-28", "ACTIVE", 0)]
    history += [("2", "2025-01-31", "ACTIVE", 0), ("2", "2025-02-28", "CLOSED", 0)]
    history += [("3", "2024-12-31", "ACTIVE", 0), ("3", "2025-02-28", "ACTIVE", 40)]
    columns = ["deal_reference", "business_date", "status", "days_past_due"]
    append_to_warehouse(
        raw, loan_snapshots=[dict(zip(columns, row)) for row in history]
    )
    projected = credit.dpd_flow_projection(spark, raw, months=3)
    assert projected.count() == 40
    last_month = dict(
        values(
            projected.filter("months_ahead = 3 AND expected_loans > 0"),
            "state",
            "expected_loans",
        )
    )
    assert last_month == pytest.approx({"CURRENT": 0.125, "PAID": 1.875, "31-60": 1})
