"""Tests for app activity features, balance features and the lending summary against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from lendloom.operators.trailing import TrailingWindows
from lendloom.plans.customers.jobs import customer_lending_summary
from lendloom.plans.deposits.jobs import balance_feature_table
from lendloom.plans.journeys.jobs import app_activity_feature_table
from tests.probes import last_written_dates
from tests.tables import append_to_warehouse, make_df, values

JANUARY = date(2025, 1, 31)
MARCH = date(2025, 3, 31)
JUNE = date(2025, 6, 30)


def test_date_is_exploded_into_exactly_the_windows_containing_it(spark):
    days_df = make_df(
        spark,
        "day date",
        [
            (day,)
            for day in ("2024-11-30", "2024-12-01", "2025-01-31", "2025-03-15", None)
        ],
    )
    windows = TrailingWindows([date(2025, 1, 2), JANUARY, JUNE], [1, 2])
    assert values(windows.spread(days_df, "day")) == [
        (date(2024, 12, 1), JANUARY, 2),
        (JANUARY, JANUARY, 1),
        (JANUARY, JANUARY, 2),
    ]


def event_row(
    event_time: str,
    session_id: int | None,
    make: str | None = None,
    version: str | None = None,
    name: str = "home",
):
    device = {"make": make, "app_version": version}
    return {
        "event_time": event_time,
        "customer_id": "01",
        "session_id": session_id,
        "event_name": name,
        "device": device,
    }


def test_sessions_and_device_changes_use_only_events_within_window(spark, raw):
    events = [
        event_row("2025-01-10 05:00:00", 1, "A", "1.0"),
        event_row("2025-02-28 23:59:00", 2, version="1.1", name="open_pocket"),
        event_row("2025-03-01 00:01:00", 2, "B", name="POCKET"),
        event_row("2025-03-01 00:01:30.5", 2, "B", "1.1"),
        *[event_row("2025-03-02 22:59:59", 3, make) for make in ("a", "B", "a", "C")],
        event_row("2025-03-03 12:00:00", None, "D"),
        event_row("2025-04-01 00:00:00", 3, "E"),
    ]
    features_df = app_activity_feature_table(
        spark, append_to_warehouse(raw, app_events=events), months=[MARCH]
    )
    assert values(
        features_df.filter("window_months < 6").drop("feature_date", "customer_id")
    ) == [
        (1, 6, 2, 4, 1, 0.0, 2, 15.25, 30.5, 2, 0, "a"),
        (3, 8, 4, 4, 2, 1 / 8, 3, pytest.approx(150.5 / 3), 150.5, 3, 1, "a"),
    ]


def test_multi_month_session_counts_once_and_is_clipped_to_each_window(spark, raw):
    events = [
        event_row(f"2025-{month}-01", 1) for month in ("01", "03", "04", "06")
    ] + [event_row("2025-06-02", 2)]
    features_df = app_activity_feature_table(
        spark, append_to_warehouse(raw, app_events=events), months=[MARCH, JUNE]
    )
    seconds_per_day = 86_400
    assert values(
        features_df, "feature_date", "window_months", "sessions", "session_seconds_max"
    ) == [
        (MARCH, 1, 1, 0),
        (MARCH, 3, 1, 59 * seconds_per_day),
        (MARCH, 6, 1, 59 * seconds_per_day),
        (JUNE, 1, 2, 0),
        (JUNE, 3, 2, 61 * seconds_per_day),
        (JUNE, 6, 2, 151 * seconds_per_day),
    ]


def test_rerunning_month_includes_late_arriving_events(spark, raw, output, store):
    for months in ([JANUARY, MARCH], [MARCH]):
        append_to_warehouse(raw, app_events=[event_row("2025-01-10 04:59:59", 1)])
        app_activity_feature_table(spark, raw, output=output, months=months)
    stored_df = store.read("app_activity_features").filter("window_months = 3")
    assert values(
        stored_df,
        "feature_date",
        "events",
        "night_days",
        "device_changes",
        "latest_make",
    ) == [
        (JANUARY, 1, 1, 0, None),
        (MARCH, 2, 1, 0, None),
    ]
    assert last_written_dates(store, "app_activity_features") == ["2025-03-31"]


def balance(
    full_date: str, amount, account_type: str | None = "Main", ledger: str = "CORE"
) -> dict:
    account = {
        "source_table": ledger,
        "customer_id": "01",
        "account_type": account_type,
    }
    return {**account, "full_date": full_date, "total_balance": amount}


def test_25pct_changes_are_counted_between_consecutive_month_ends_within_window(
    spark, raw
):
    rows = [
        balance("2024-12-31", 1000),
        balance("2025-01-31", 100),
        balance("2025-03-31", 400),
        balance("2025-04-30", 500),
        balance("2025-05-31", 375),
        balance("2025-06-30", "468.74"),
        *[
            balance("2025-06-29", 1),
            balance("2025-06-30", 1, ledger="TD"),
            balance("2025-02-28", None),
        ],
    ]
    features_df = balance_feature_table(
        spark, append_to_warehouse(raw, account_balances=rows), months=[JUNE]
    ).filter("all_types")
    assert values(
        features_df,
        "window_months",
        "months",
        "rises_25pct",
        "falls_25pct",
        "balance_diff",
    ) == [
        (3, 3, 0, 1, Decimal("-31.26")),
        (6, 5, 1, 1, Decimal("368.74")),
        (12, 6, 1, 2, Decimal("-531.26")),
    ]


def test_null_account_type_is_separate_series_and_undefined_ratios_are_null(spark, raw):
    rows = [
        balance("2025-02-28", 10, None),
        balance("2025-02-28", 20),
        *[balance("2025-03-31", -10)] * 2,
    ]
    features_df = balance_feature_table(
        spark, append_to_warehouse(raw, account_balances=rows), months=[MARCH]
    )
    columns = [
        "all_types",
        "account_type",
        "balance_latest",
        "balance_avg",
        "balance_stdev",
        "latest_over_avg",
    ]
    assert values(
        features_df.filter("window_months = 3"), *columns, "share_of_all"
    ) == [
        (False, None, None, 10.0, None, None, 2.0),
        (False, "Main", -20, 0.0, pytest.approx(800**0.5), None, 0.0),
        (True, None, -20, 5.0, pytest.approx(1250**0.5), -4.0, 1.0),
    ]


def test_lending_summary(spark, raw):
    def offer_row(customer_id, offer_id, business_date, created_at, expires_at, limit):
        keys = {
            "customer_id": customer_id,
            "loan_offer_id": offer_id,
            "business_date": business_date,
        }
        return {
            **keys,
            "created_at": created_at,
            "expires_at": expires_at,
            "overdraft_initial_facility_limit": limit,
        }

    def application_row(application_id, status):
        pairs = {"application_id": application_id, "status": status}.items()
        properties = [
            {"key": key, "value": {"string_value": value}} for key, value in pairs
        ]
        return {
            "customer_id": "01",
            "event_name": "loan_application",
            "event_props": properties,
        }

    def loan_row(
        deal_reference, business_date, customer_id, status, amount, days_past_due
    ):
        keys = {
            "deal_reference": deal_reference,
            "business_date": business_date,
            "lfs_customer_id": customer_id,
        }
        return {
            **keys,
            "status": status,
            "plafond": amount,
            "days_past_due": days_past_due,
            "start_date": f"2025-01-0{deal_reference}",
        }

    offers = [
        offer_row("01", "A", "2025-09-30", "2025-09-09", None, "1"),
        offer_row("01", "B", "2025-10-31", None, None, "2"),
        offer_row("01", "D", "2025-10-31", "2025-08-01", None, "3"),
        offer_row("01", "C", "2025-10-31", "2025-08-01", "2025-11-10", "1000"),
        offer_row("02", "E", "2025-10-31", None, "2025-11-09 23:59:59", "0"),
        offer_row(None, "F", "2025-10-31", None, None, None),
    ]
    events = [
        application_row(*status_change)
        for status_change in [
            ("1", "REJECTED"),
            ("1", "Approve"),
            ("2", "approve"),
            (None, ""),
        ]
    ]
    loans = [
        loan_row("1", "2025-02-28", "02", "ACTIVE", 900, 45),
        loan_row("1", "2025-03-31", "01", "CLOSED", 700, 0),
        loan_row("2", "2025-03-31", "01", "ACTIVE", 500, 3),
        loan_row("3", "2025-03-31", "01", "active", None, None),
    ]
    append_to_warehouse(
        raw, offer_snapshots=offers, app_events=events, loan_snapshots=loans
    )
    summary_df = customer_lending_summary(spark, raw)
    assert values(summary_df.drop("product_code", "risk_bracket")) == [
        (
            "01",
            "C",
            1000,
            False,
            2,
            1,
            1,
            3,
            1,
            1,
            date(2025, 1, 1),
            date(2025, 1, 3),
            700,
            1200,
            500,
            1.2,
            0.5,
            45,
        ),
        (
            "02",
            "E",
            0,
            True,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            0,
            0,
            None,
            None,
            None,
        ),
    ]
