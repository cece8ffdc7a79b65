"""Loan marketing metrics: touches per offer and channel, notification timelines and campaign reach."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    upper,
    when,
)

from lendloom.functions.dates import as_date, start_of_day, format_year_month
from lendloom.functions.labels import map_to_category, first_match
from lendloom.functions.measures import percent, total
from lendloom.functions.text import contains_any
from lendloom.operators.joins import lookup_join
from lendloom.operators.reshape import explode_records
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY
from lendloom.plans.eligibility.panel import PANEL_KEY
from lendloom.plans.journeys.stages import (
    LOAN_MARKER,
    last_open_day,
    prefilter_log_by_offers,
)
from lendloom.plans.offers import rules

# Campaign types for each app channel. Messenger blasts ('wa') come from the separate notifications log.
APP_CHANNELS = {
    "push": ("Mobile Push - Android", "Mobile Push - iOS", "Push"),
    "bell": ("App Inbox", "NotificationInbox"),
    "inapp": ("InApp",),
    "email": ("Email",),
}
CHANNELS = (*APP_CHANNELS, "wa")

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
SKETCH_PRECISION = 14


def _filter_loan_marketing(events: DataFrame) -> DataFrame:
    return events.filter(
        col("customer_id").isNotNull() & upper("campaign_name").contains(LOAN_MARKER)
    )


def build_touchpoints(events: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return one row per message send or click, with ``customer_id``, ``channel``, ``kind`` and ``time``.

    Viewing an in-app message counts as a send, and reading a messenger blast counts as a click.
    """
    event_name = upper("event_name")
    is_sent = event_name.contains("SENT") | (
        (col("channel") == "inapp") & event_name.contains("VIEWED")
    )
    app_touches = (
        _filter_loan_marketing(events)
        .withColumn("channel", map_to_category("campaign_type", APP_CHANNELS))
        .withColumn(
            "kind",
            first_match({"sent": is_sent, "click": event_name.contains("CLICK")}),
        )
        .select("customer_id", "channel", "kind", col("event_time").alias("time"))
    )
    messenger_touches = (
        notifications.filter(col("notification_source") == "WA")
        .withColumns(
            {"channel": lit("wa"), "sent": col("sent_at"), "click": col("read_at")}
        )
        .unpivot(["customer_id", "channel"], ["sent", "click"], "kind", "time")
    )
    return app_touches.unionByName(messenger_touches).dropna()


def _channel_aggregates(channel: str) -> list[Column]:
    matches_channel = col("channel") == channel
    touch_date = when(matches_channel, col("day"))
    return [
        total("sent", matches_channel).alias(f"{channel}_sent_count"),
        total("click", matches_channel).alias(f"{channel}_click_count"),
        F.min(touch_date).alias(f"{channel}_first_date"),
        F.max(touch_date).alias(f"{channel}_last_date"),
    ]


def touch_counters(
    panel: DataFrame, events: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Count touches per offer and channel on the days strictly between offer creation and take-up or expiry.

    The panel is scanned three times, so it should be materialised first.
    """
    daily_touches = (
        prefilter_log_by_offers(build_touchpoints(events, notifications), "time", panel)
        .groupBy(
            col("customer_id").alias("recipient"),
            as_date("time").alias("day"),
            "channel",
        )
        .agg(*[count_if(col("kind") == kind).alias(kind) for kind in ("sent", "click")])
    )
    join_conditions = [
        col("customer_id") == col("recipient"),
        col("day") > col("created_date"),
        col("day") < last_open_day(),
    ]
    aggregates = [
        column for channel in CHANNELS for column in _channel_aggregates(channel)
    ]
    return (
        panel.join(daily_touches, join_conditions, "left")
        .groupBy(*PANEL_KEY)
        .agg(*aggregates)
    )


def summarize_channel_performance(
    panel: DataFrame, touch_counts: DataFrame
) -> DataFrame:
    """Compute offer reach and click rate by channel and take-up outcome."""
    channel_counts = explode_records(
        {
            "channel": channel,
            "sent": col(f"{channel}_sent_count"),
            "clicks": col(f"{channel}_click_count"),
        }
        for channel in CHANNELS
    )
    return (
        panel.join(touch_counts, CUSTOMER_DATE_KEY)
        .select("flag_takeup", channel_counts)
        .groupBy("channel", "flag_takeup")
        .agg(
            count("*").alias("offers"),
            count_if(col("sent") > 0).alias("offers_reached"),
            F.sum("sent").alias("sent"),
            F.sum("clicks").alias("clicks"),
        )
        .withColumns(
            {
                "reach_pct": percent("offers_reached", "offers"),
                "click_rate_pct": percent("clicks", "sent"),
            }
        )
    )


def build_notification_timeline(
    offers: DataFrame, events: DataFrame, day: date, since: date
) -> DataFrame:
    """Return loan marketing events timed relative to each customer's latest open offer not agreed before ``day``."""
    agreed_at = col("agreement_agreed_at")
    latest_offers = (
        offers.filter(
            (col("business_date") == day)
            & rules.is_unblocked()
            & rules.is_open_in_month()
        )
        .filter(
            col("created_at").isNotNull()
            & (agreed_at.isNull() | (agreed_at >= start_of_day(day)))
        )
        .groupBy("customer_id")
        .agg(F.max(struct("created_at", "expires_at")).alias("offer"))
    )
    messages = _filter_loan_marketing(events).filter(
        col("event_time") >= start_of_day(since)
    )
    event_date = as_date("event_time")
    # Aggregate and join back to avoid skew: a window function would put all of a customer's events in one task.
    date_ranges = messages.groupBy("customer_id").agg(
        F.min(event_date).alias("first_notification_date"),
        F.max(event_date).alias("last_notification_date"),
    )
    created_date = as_date("offer.created_at")
    expires_date = as_date("offer.expires_at")
    return lookup_join(
        messages,
        latest_offers.join(date_ranges, "customer_id"),
        ["customer_id"],
        "inner",
    ).select(
        "customer_id",
        event_date.alias("notification_date"),
        "event_name",
        "campaign_name",
        "campaign_type",
        event_date.between(created_date, expires_date).alias("in_offer_period"),
        datediff(event_date, created_date).alias("days_from_offer"),
        "first_notification_date",
        "last_notification_date",
    )


def reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct customers per month, merging the monthly HLL sketches for an 'all' total."""
    event_name = upper("event_name")
    keywords_by_label = {
        "Sent": ["SENT"],
        "View": ["VIEW", "IMPRESS"],
        "Click": ["CLICK"],
    }
    interaction = first_match(
        {
            label: contains_any(event_name, keywords)
            for label, keywords in keywords_by_label.items()
        },
        "Other",
    )
    return (
        _filter_loan_marketing(events)
        .groupBy(
            format_year_month("event_time").alias("month"),
            "campaign_type",
            interaction.alias("interaction"),
        )
        .agg(
            count("*").alias("events"),
            F.min(as_date("event_time")).alias("first_date"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"),
        )
        .withColumn("event_month", explode(array("month", lit("all"))))
        .groupBy("event_month", "campaign_type", "interaction")
        .agg(
            F.sum("events").alias("event_count"),
            F.min("first_date").alias("first_date"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )
