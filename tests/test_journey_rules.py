"""Tests for app journeys, marketing touches and applications against hand-computed results. All IDs are synthetic."""

from datetime import date, datetime

from lendloom.plans.journeys import applications, marketing, sessions, stages
from tests.tables import make_df, values

PANEL_SCHEMA = (
    "business_date date, customer_id string, created_date date, expires_date date, start_date date,"
    " is_carry_over_offer int, flag_takeup int"
)
ENTRY = "C_DL_entry_x"
HUB = "C_DL_hub_x"
LANDING = "C_DL_draw_landing"
AGREEMENT = "C_DL_draw_agreement"


def offer(customer_id, start_date=None, created="2025-03-10"):
    return (
        "2025-03-31",
        customer_id,
        created,
        "2025-04-10",
        start_date,
        0,
        int(start_date is not None),
    )


def event_row(customer_id, event_time, name, **extra_fields):
    return {
        "customer_id": customer_id,
        "event_time": event_time,
        "event_name": name,
        **extra_fields,
    }


def application_event_row(customer_id, event_time, *properties):
    entries = [
        {"key": key, "value": {"string_value": value}} for key, value in properties
    ]
    return event_row(customer_id, event_time, "loan_application", event_props=entries)


def test_journey_window_includes_creation_and_takeup_dates(spark):
    panel = make_df(
        spark,
        PANEL_SCHEMA,
        [offer("a", "2025-03-20"), offer("b", "2025-03-25", "2025-03-01"), offer("c")],
    )
    events = [
        event_row("a", "2025-03-09 23:59:59", ENTRY),
        *[event_row("a", "2025-03-10", ENTRY)] * 2,
        event_row("a", "2025-03-18 23:00", AGREEMENT),
        event_row("a", "2025-03-20 23:59:59", HUB),
        event_row("a", "2025-03-21", AGREEMENT),
        event_row("b", "2025-03-01", ENTRY),
        event_row("b", "2025-03-25 23:59:59", HUB),
        event_row("c", "2025-03-15", ENTRY),
    ]
    summary = stages.build_stage_summary(panel, make_df(spark, "app_events", events))
    count_columns = ["total_entry", "total_loan_hub", "total_agreement"]
    diff_columns = [
        "diff_agree_created",
        "diff_agree_entry",
        "diff_agree_loan_hub",
        "diff_agree_pii",
    ]
    assert values(
        summary, "customer_id", *count_columns, "latest_agreement", *diff_columns
    ) == [
        ("a", 2, 1, 1, datetime(2025, 3, 18, 23), 8, 8, -2, None),
        ("b", 1, 1, 0, None, None, None, None, None),
    ]


def test_touches_count_strictly_between_creation_and_takeup_or_expiry(spark):
    def touch_row(
        customer_id, day, name="Message Sent", channel="Push", campaign="march_dl"
    ):
        return event_row(
            customer_id, day, name, campaign_type=channel, campaign_name=campaign
        )

    days = [
        "2025-03-10 23:59",
        "2025-03-11",
        "2025-03-19 23:59",
        "2025-03-20",
        "2025-04-09 23:59",
        "2025-04-10",
    ]
    events = [touch_row(customer_id, day) for customer_id in "abc" for day in days]
    events += [
        touch_row("a", "2025-03-12", "Message Viewed", channel)
        for channel in ("InApp", "Push")
    ]
    events += [
        touch_row("a", "2025-03-12", "Message Clicked"),
        touch_row("a", "2025-03-12", campaign="savings"),
    ]
    notification = {
        "customer_id": "a",
        "notification_source": "WA",
        "sent_at": "2025-03-10",
        "read_at": "2025-03-13",
    }
    panel = make_df(
        spark,
        PANEL_SCHEMA,
        [offer("a", "2025-03-20"), offer("b"), offer("c", created=None)],
    )
    actual = marketing.touch_counters(
        panel,
        make_df(spark, "app_events", events),
        make_df(spark, "notifications", [notification]),
    )
    columns = [
        "push_sent_count",
        "push_click_count",
        "inapp_sent_count",
        "wa_sent_count",
        "wa_click_count",
    ]
    assert values(
        actual, "customer_id", *columns, "push_first_date", "push_last_date"
    ) == [
        ("a", 2, 1, 1, 0, 1, date(2025, 3, 11), date(2025, 3, 19)),
        ("b", 4, 0, 0, 0, 0, date(2025, 3, 11), date(2025, 4, 9)),
        ("c", 0, 0, 0, 0, 0, None, None),
    ]


def test_funnel_counts_skipped_stages_as_reached(spark):
    panel = make_df(
        spark,
        PANEL_SCHEMA,
        [offer("a"), offer("b"), offer("c"), offer("d"), offer("e", created=None)],
    )
    events = [
        *[event_row("a", "2025-03-10", ENTRY)] * 2,
        event_row("a", "2025-04-11", LANDING),
        event_row("b", "2025-04-10 23:59", LANDING),
        event_row("c", "2025-03-15", ENTRY),
        event_row("c", "2025-03-14", AGREEMENT),
        event_row("d", "2025-03-15", "C_DL_faq"),
        event_row("e", "2025-03-15", ENTRY),
    ]
    funnel = stages.build_dropoff_funnel(panel, make_df(spark, "app_events", events))
    assert values(
        funnel,
        "stage_number",
        "offers",
        "visited",
        "reached",
        "stopped",
        "drop_off_pct",
    ) == [
        (1, 5, 2, 3, 1, 100 / 3),
        (2, 5, 0, 2, 0, 0),
        (3, 5, 1, 2, 1, 50),
        *[(stage_number, 5, 0, 1, 0, 0) for stage_number in (4, 5, 6)],
        (7, 5, 1, 1, 1, None),
    ]


def test_sessions_can_span_hours_and_overlap(spark, configure):
    # This time zone has a DST transition during the first session, which must not affect the result.
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    events = [
        event_row("a", "2025-03-30 00:59:59.5", HUB, session_id=9),
        *[event_row("a", "2025-03-30 00:59:59.5", ENTRY, session_id=9)] * 2,
        event_row("a", "2025-03-30 01:00", LANDING, session_id=9),
        event_row("a", "2025-03-30 01:00:10", HUB, session_id=9),
        event_row("a", "2025-03-30 04:00:10", AGREEMENT, session_id=9),
        event_row("a", "2025-03-30 09:00", "C_DL_faq", session_id=9),
        *[
            event_row("a", "2025-03-30 04:00", ENTRY, session_id=session_id)
            for session_id in (2, 1, None)
        ],
        event_row("a", "2025-03-30 04:00:01", ENTRY, session_id=1),
        event_row("a", "2025-03-31 04:00", ENTRY, session_id=0),
    ]
    actual = sessions.build_journey_sessions(make_df(spark, "app_events", events))
    duration_columns = [
        "seconds_entry",
        "seconds_loan_hub",
        "seconds_landing",
        "seconds_agreement",
        "seconds_away",
    ]
    assert values(
        actual, "session_number", "session_id", "events", *duration_columns
    ) == [
        (1, 9, 6, 0, 10_800.5, 10, 0, None),
        (2, 1, 2, 1, 0, 0, 0, -10),
        (3, 2, 1, 0, 0, 0, 0, -1),
        (4, 0, 1, 0, 0, 0, 0, 86_400),
    ]


def test_approval_report_deduplicates_applications_and_uses_first_duplicate_key(spark):
    events = [
        application_event_row(
            "a", "2025-01-01", ("application_id", "1"), ("status", "Approve")
        ),
        application_event_row(
            "a", "2025-01-05", ("application_id", "1"), ("status", "ACTIVATED")
        ),
        application_event_row(
            "b",
            "2025-01-09",
            ("application_id", "2"),
            ("status", "NEW"),
            ("status", "ACTIVATED"),
        ),
        application_event_row("c", "2025-02-01", ("status", "ACTIVATED")),
    ]
    report = applications.build_approval_report(make_df(spark, "app_events", events))
    assert values(report) == [
        (None, None, 2, 1, 50, date(2025, 1, 1), date(2025, 1, 9))
    ]


def test_funnel_counts_applications_at_or_after_offer_creation(spark):
    offers = [
        {"customer_id": customer_id, "created_at": "2025-01-10 12:00"}
        for customer_id in "abc"
    ]
    events = [
        application_event_row("a", "2025-01-10 12:00", ("status", "ACTIVATED")),
        application_event_row("b", "2025-01-10 11:59:59", ("status", "ACTIVATED")),
        application_event_row("c", "2025-09-01", ("status", "Approve")),
    ]
    funnel = applications.build_application_funnel(
        make_df(spark, "offer_snapshots", offers), make_df(spark, "app_events", events)
    )
    assert values(funnel) == [("2025-01", 3, 2, 1, 66.67, 50)]
