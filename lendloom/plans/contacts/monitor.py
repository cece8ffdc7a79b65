"""Reports over the unified contact log: per day for monitoring, and per loan across channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_format,
    hour,
    lower,
    min_by,
    trim,
    upper,
    weekday,
    when,
)

from lendloom.functions.dates import format_time_of_day
from lendloom.functions.measures import (
    any_row_matches,
    to_flag,
    percent,
    safe_divide,
    rounded_percent,
)
from lendloom.functions.ordering import nulls_last_key, descending_time_key
from lendloom.plans.contacts import statuses
from lendloom.plans.contacts.logs import MESSENGER, PUSH, filter_loan_pushes


def _contact_funnel_flags() -> dict[str, Column]:
    """Return a boolean column for each contact funnel stage, from active number to promise to pay."""
    status = col("status")
    person_contacted = col("person_contacted")
    is_push = col("activity_type") == PUSH
    is_active_number = is_push | ~lower(trim(status)).isin(*statuses.INACTIVE_NUMBER)
    is_answered = when(is_push, status == "READ").otherwise(
        status.isin(*statuses.ANSWERED)
    )
    return {
        "active_number": is_active_number,
        "answered": is_answered,
        "rpc": is_answered & (person_contacted.isNull() | (person_contacted == "RPC")),
        "tpc": is_answered & (person_contacted == "TPC"),
        "ptp": ~is_push & status.isin(*statuses.PROMISE_TO_PAY),
    }


def daily_activity(log: DataFrame) -> DataFrame:
    """Aggregate volumes, funnel stage counts and first and last activity times by day, status and channel."""
    flags = _contact_funnel_flags()
    return (
        log.withColumns({**flags, "status": upper("status")})
        .groupBy(
            "activity_date", "activity_type", "status", "is_dpd", "channel", "category"
        )
        .agg(
            date_format("activity_date", "EEEE").alias("day_of_week"),
            F.count("*").alias("activities"),
            count_distinct("collector").alias("collectors"),
            count_distinct("loan_reference").alias("loans"),
            *[count_if(name).alias(name) for name in flags],
            format_time_of_day(F.min("activity_time")).alias("min_time"),
            format_time_of_day(F.max("activity_time")).alias("max_time"),
        )
    )


def build_weekday_profile(log: DataFrame) -> DataFrame:
    """Aggregate active days, average daily volume and funnel stage rates by channel and weekday."""
    count = F.count("*")
    active_days = count_distinct("activity_date")
    return (
        log.filter(col("activity_date").isNotNull())
        .groupBy("channel", (weekday("activity_date") + 1).alias("iso_weekday"))
        .agg(
            active_days.alias("active_days"),
            count.alias("activities"),
            safe_divide(count, active_days).alias("activities_per_day"),
            *[
                percent(count_if(flag), count).alias(f"{name}_pct")
                for name, flag in _contact_funnel_flags().items()
            ],
        )
    )


def get_latest_activity_dates(activity: DataFrame) -> DataFrame:
    """Return the latest date per activity type in the daily table, as a measure of each log's freshness."""
    return activity.groupBy("activity_type").agg(
        F.max("activity_date").alias("latest_date")
    )


def count_contacts_per_loan(log: DataFrame) -> DataFrame:
    """Count each loan's phone, messenger and push contacts, and flag whether any reached the customer."""
    status = col("status")
    activity_time = col("activity_time")
    is_push = col("channel") == PUSH
    is_message = col("channel") == MESSENGER
    is_phone = ~is_push & ~is_message
    is_message_read = is_message & (status == statuses.MESSAGE_READ)
    is_push_read = is_push & (status == "READ")
    is_successful_call = is_phone & col("category").isin(
        "commitment_payment", "successful_no_commit"
    )
    recency_key = when(
        is_phone & activity_time.isNotNull(),
        nulls_last_key(descending_time_key(activity_time), status),
    )
    return log.groupBy("loan_reference").agg(
        count_if(is_phone).alias("phone_call_count"),
        F.min(when(is_phone, activity_time)).alias("phone_first_attempt"),
        min_by(status, recency_key).alias("phone_last_status"),
        count_if(is_message).alias("wa_sent_count"),
        count_if(is_message_read).alias("wa_read_count"),
        count_if(is_push).alias("push_sent_count"),
        count_if(is_push_read).alias("push_read_count"),
        F.count("*").alias("total_contact_attempts"),
        sum(
            to_flag(any_row_matches(channel))
            for channel in (is_phone, is_message, is_push)
        ).alias("channels_used"),
        any_row_matches(is_message_read | is_push_read | is_successful_call).alias(
            "contact_success"
        ),
    )


def compute_read_rate_by_hour(notifications: DataFrame) -> DataFrame:
    """Compute sent and read counts and the read rate by notification code and send hour.

    The hour is taken from ``created_at`` as stored, and the status is matched case-insensitively.
    """
    is_read = upper("notification_status") == "READ"
    return (
        filter_loan_pushes(notifications)
        .groupBy("notification_code", hour("created_at").alias("send_hour"))
        .agg(F.count("*").alias("sent_count"), count_if(is_read).alias("read_count"))
        .withColumn("read_rate_pct", rounded_percent("read_count", "sent_count"))
    )
