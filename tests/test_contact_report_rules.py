"""Tests for the contact, marketing and person reports against hand-computed results. All names and IDs are synthetic."""

from datetime import date, datetime

import pytest

from lendloom.plans.collection import mart
from lendloom.plans.contacts import health, monitor
from lendloom.plans.contacts.logs import (
    OVERDUE_NOTICE,
    REPAYMENT_REMINDER,
    build_contact_log,
)
from lendloom.plans.customers import persons
from lendloom.plans.customers.systems import PLACEHOLDER_ID
from lendloom.plans.journeys import marketing
from tests.tables import make_df, raw_rows, values

MARCH_END = date(2025, 3, 31)


def pushes(spark, columns: str, rows):
    defaults = {"notification_code": REPAYMENT_REMINDER, "deep_link": "accountId=01"}
    return raw_rows(spark, "notifications", columns, rows, **defaults)


def customers(spark, columns: str, rows):
    return raw_rows(
        spark,
        "customer_snapshots",
        columns,
        rows,
        business_date=MARCH_END,
        customer_status="ACTIVE",
    )


def test_push_is_attributed_to_borrower_loan_until_one_month_after_due_date(spark):
    loans = [("01", "A", "2025-01-31", "2024-12"), ("02", "B", "2025-01-31", "2024-12")]
    population_df = make_df(
        spark,
        "deal_reference string, customer_id string, due_date date, cohort_month string",
        loans,
    )
    rows = [
        (
            REPAYMENT_REMINDER,
            "accountId=&accountId=01x",
            "A",
            "2025-01-30 23:59",
            "READ",
        ),
        (REPAYMENT_REMINDER, "accountId=01", "A", "2025-01-31", "read"),
        (OVERDUE_NOTICE, "accountId=01", "A", "2025-02-28 23:59", "UNREAD"),
        (OVERDUE_NOTICE, "accountId=01", "A", "2025-03-01", "READ"),
        (OVERDUE_NOTICE, "accountId=01", "B", "2025-02-01", "READ"),
        (OVERDUE_NOTICE, "accountId=1", "A", "2025-02-01", "READ"),
        (OVERDUE_NOTICE, "accountid=01", "A", "2025-02-01", "READ"),
        ("DL_Offer_Blast", "accountId=01", "A", "2025-02-01", "READ"),
    ]
    pushes_df = pushes(
        spark,
        "notification_code deep_link customer_id created_at notification_status",
        rows,
    )
    assert values(mart.build_notification_counters(population_df, pushes_df)) == [
        ("01", 3, 1, 1, 2, 1, 1, 0),
        ("02", *[0] * 7),
    ]
    assert values(mart.summarize_notification_timing(population_df, pushes_df)) == [
        ("2024-12", OVERDUE_NOTICE, 1, 0, 1, 28, 28, 28.0),
        ("2024-12", REPAYMENT_REMINDER, 2, 1, 1, -1, 0, -0.5),
    ]
    assert values(mart.build_notification_funnel(population_df, pushes_df)) == [
        (OVERDUE_NOTICE, 5, 4, 3, 2, 1),
        (REPAYMENT_REMINDER, 2, 2, 2, 2, 2),
    ]


def test_push_read_status_is_case_insensitive_but_not_trimmed(spark):
    rows = [
        ("2025-01-01 23:00", "read"),
        ("2025-01-02 23:59:59", "READ"),
        ("2025-01-03 23:30", "READ "),
    ]
    rows += [("2025-01-04", None)]
    assert values(
        monitor.compute_read_rate_by_hour(
            pushes(spark, "created_at notification_status", rows)
        )
    ) == [
        (REPAYMENT_REMINDER, 0, 1, 0, 0.0),
        (REPAYMENT_REMINDER, 23, 3, 2, 66.67),
    ]


@pytest.fixture
def log(spark):
    calls = [
        ("01", "2025-03-02", "09:00:00", "Invalid"),
        ("01", "2025-03-09", "10:00:00", "Voice Mail"),
        ("01", "2025-03-09", "10:00:00", "PAYMENT PLAN"),
        ("01", "2025-03-09", "10:00:00", None),
        ("02", "2025-03-03", "noon", "Invalid"),
        ("02", "2025-03-03", "11:00:00", "WA - Sent"),
        ("03", "2025-03-03", "11:00:00", "WA - Read"),
    ]
    unread_df = pushes(
        spark,
        "deep_link created_at notification_status",
        [("accountId=02", "2025-03-08", "UNREAD")],
    )
    return build_contact_log(
        raw_rows(
            spark, "collection_calls", "card_no call_date call_time status", calls
        ),
        unread_df,
    )


def test_contacts_per_loan(log):
    assert values(monitor.count_contacts_per_loan(log)) == [
        ("01", 4, datetime(2025, 3, 2, 9), "PAYMENT PLAN", 0, 0, 0, 0, 4, 1, True),
        ("02", 1, None, None, 1, 0, 1, 0, 3, 3, False),
        ("03", 0, None, None, 1, 1, 0, 0, 1, 1, True),
    ]


def test_weekday_profile_starts_on_monday_and_averages_over_active_days(log):
    columns = [
        "channel",
        "iso_weekday",
        "active_days",
        "activities_per_day",
        "answered_pct",
        "ptp_pct",
    ]
    assert values(monitor.build_weekday_profile(log), *columns) == [
        ("Manual Call", 1, 1, 1.0, 0.0, 0.0),
        ("Manual Call", 7, 2, 2.0, 50.0, 25.0),
        ("Messenger", 1, 1, 2.0, 0.0, 0.0),
        ("Push_Notification", 6, 1, 1.0, 0.0, 0.0),
    ]


def test_feed_health_includes_dates_with_no_rows(spark):
    times = [
        (time,)
        for time in ("2025-03-01 10:00:00+00", "10:00:00", "not time", "10:00", None)
    ]
    calls_df = raw_rows(
        spark, "collection_calls", "call_time", times, business_date="2025-03-01"
    )
    pushes_df = pushes(
        spark,
        "created_at deep_link",
        [("2025-03-03", "accountId=7"), ("2025-03-03", "accountId=x7")],
    )
    assert values(health.build_feed_health_report(calls_df, pushes_df)) == [
        (date(2025, 3, 1), 5, 1, 2, 2, 0, 0, None, True, 0, None),
        (date(2025, 3, 2), 0, 0, 0, 0, 0, 0, None, True, 1, None),
        (date(2025, 3, 3), 0, 0, 0, 0, 2, 1, 50.0, True, 2, 0),
    ]


def test_notification_timeline_uses_latest_offer_not_yet_agreed(spark):
    rows = [
        ("01", "2025-03-01", "2025-05-01", None),
        ("01", "2025-03-10 12:00", "2025-04-10", "2025-03-31"),
        ("02", "2025-03-10", "2025-04-10", "2025-03-30 23:59"),
    ]
    columns = "customer_id created_at expires_at agreement_agreed_at"
    offers_df = raw_rows(
        spark,
        "offer_snapshots",
        columns,
        rows,
        business_date=MARCH_END,
        offer_status="EXPIRED",
    )
    times = [
        "2025-02-28 23:59",
        "2025-03-09",
        "2025-03-10 08:00",
        "2025-04-10 23:00",
        "2025-04-11",
    ]
    messages = [
        *[("01", time, "spring_dl") for time in times],
        ("01", "2025-05-01", "x"),
        ("02", "2025-03-15", "DL"),
    ]
    events_df = raw_rows(
        spark, "app_events", "customer_id event_time campaign_name", messages
    )
    timeline_df = marketing.build_notification_timeline(
        offers_df, events_df, MARCH_END, date(2025, 3, 1)
    )
    assert values(timeline_df, "days_from_offer", "in_offer_period") == [
        (-1, False),
        (0, True),
        (31, True),
        (32, False),
    ]
    date_ranges = values(
        timeline_df, "first_notification_date", "last_notification_date"
    )
    assert set(date_ranges) == {(date(2025, 3, 9), date(2025, 4, 11))}


def test_channel_reach_counts_each_offer_once_regardless_of_message_count(spark):
    offers = [
        (
            MARCH_END,
            customer_id,
            "2025-03-01",
            "2025-04-01",
            None,
            int(customer_id == "03"),
        )
        for customer_id in ("01", "02", "03")
    ]
    schema = "business_date date, customer_id string, created_date date, expires_date date, start_date date"
    panel_df = make_df(spark, f"{schema}, flag_takeup int", offers)
    event_names = [("Message Sent",)] * 4 + [("Message Clicked",), ("Message Viewed",)]
    defaults = {
        "customer_id": "01",
        "event_time": "2025-03-02",
        "campaign_name": "DL",
        "campaign_type": "Email",
    }
    events_df = raw_rows(spark, "app_events", "event_name", event_names, **defaults)
    result_df = marketing.summarize_channel_performance(
        panel_df, marketing.touch_counters(panel_df, events_df, pushes(spark, "", []))
    )
    assert values(result_df.filter("channel = 'email'")) == [
        ("email", 0, 2, 1, 4, 1, 50.0, 25.0),
        ("email", 1, 1, 0, 0, 0, 0.0, None),
    ]


def test_name_matching_ignores_case_and_padding_but_is_accent_sensitive(spark):
    app_records = [
        ("Zoé Vex", "1"),
        ("Orrin", "2"),
        ("ORRIN", "9"),
        ("Quill", None),
        ("", "5"),
    ]
    lending_records = [
        (" ZOÉ VEX ", "1"),
        ("orrin", "2"),
        ("Quill", None),
        ("Zoe Vex", "1"),
        (" ", "5"),
    ]
    rows = [(f"A{index}", "LFS", *record) for index, record in enumerate(app_records)]
    rows += [
        (f"{index}", "LP", *record) for index, record in enumerate(lending_records)
    ]
    customers_df = customers(
        spark, "customer_id customer_source full_name id_number", rows
    )
    assert values(persons.count_name_matches(customers_df, MARCH_END)) == [
        ("0", 1, 1, 1, "confirmed"),
        ("1", 2, 1, 1, "ambiguous"),
        ("2", 1, 0, 0, "unconfirmed"),
        ("3", 0, 1, 0, "no_name_match"),
        ("4", 0, 1, 0, "no_name_match"),
    ]


def test_platform_path_sorts_null_dates_first_and_breaks_ties_by_source_system(spark):
    rows = [
        ("1", "LP", "2025-01-11", 10),
        ("1", "LFS", "2025-01-11", None),
        ("1", "LP", "2025-01-01", 5),
        ("1", "SHARIA", None, 1),
        ("2", "LFS", None, None),
        ("3", "LFS", "2025-01-01", 7),
        ("4", "LP", None, 1),
        *[(invalid_id, "LFS", None, 1) for invalid_id in (None, PLACEHOLDER_ID)],
    ]
    customers_df = customers(
        spark, "id_number customer_source customer_start_date total_balance", rows
    )
    assert values(persons.summarize_platform_paths(customers_df, MARCH_END)) == [
        ("LFS", 1, 2, 50.0, 3.5, 0.0),
        ("LP", 1, 1, 25.0, 1.0, None),
        ("SHARIA > LP > LFS > LP", 3, 1, 25.0, 16.0, 10.0),
    ]
    assert values(persons.count_persons_by_platform_count(customers_df, MARCH_END)) == [
        (1, 3, 3, 1.0, 75.0),
        (3, 1, 4, 4.0, 25.0),
    ]
