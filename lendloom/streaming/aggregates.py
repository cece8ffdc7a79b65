"""The running totals behind the live tables. Each works on a stream and on a whole table alike.

They use only counts, sums and extremes, so neither the order nor the batching of rows matters, and
each task combines its rows before the shuffle. There is no watermark, because no row is too late; the
state is one row per key of the result.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from lendloom.functions.dates import as_date, is_weekend, start_of_day
from lendloom.functions.labels import first_match
from lendloom.functions.measures import sum_money
from lendloom.functions.ordering import descending_time_key
from lendloom.plans.contacts.logs import (
    filter_dated_calls,
    is_overdue_notice,
    filter_loan_pushes,
)
from lendloom.plans.deposits.ledgers import core_accounts, is_successful
from lendloom.plans.journeys.stages import extract_loan_events

LOW_CALL_VOLUME = 10_000
NO_CALLS = "CRITICAL: Zero activity"
NO_PUSHES = "ALERT: No notifications"


def contact_volumes(
    calls: DataFrame, notifications: DataFrame, low_volume: int = LOW_CALL_VOLUME
) -> DataFrame:
    """Calls and push reminders per day, with an alert where either is missing or low."""
    call_days = filter_dated_calls(calls).select(col("call_day").alias("activity_date"))
    push_days = filter_loan_pushes(notifications).select(
        as_date("created_at").alias("activity_date"),
        is_overdue_notice().alias("overdue"),
    )
    call_alerts = {
        NO_CALLS: col("calls") == 0,
        "ALERT: Low volume": col("calls") < low_volume,
    }
    push_alerts = {
        NO_PUSHES: col("pushes") == 0,
        "ALERT: No overdue notices": (col("overdue_pushes") == 0)
        & ~is_weekend("activity_date"),
    }
    return (
        call_days.unionByName(push_days, allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(
            count_if(col("overdue").isNull()).alias("calls"),
            count("overdue").alias("pushes"),
            count_if("overdue").alias("overdue_pushes"),
        )
        .withColumn("call_health", first_match(call_alerts, "OK"))
        .withColumn("push_health", first_match(push_alerts, "OK"))
    )


def journey_progress(events: DataFrame) -> DataFrame:
    """Per customer and journey stage: events so far, the first and latest time, and the latest event."""
    latest = F.min(struct(descending_time_key("event_time").alias("age"), "event_name"))
    return (
        extract_loan_events(events)
        .groupBy("customer_id", "stage")
        .agg(
            count("*").alias("event_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("latest_time"),
            latest["event_name"].alias("latest_event_name"),
        )
    )


def opening_balances(balances: DataFrame, closing_date: date) -> DataFrame:
    """Each customer's total in the core ledger on the closing date."""
    return (
        core_accounts(balances)
        .filter((col("full_date") == closing_date) & col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(sum_money("total_balance").alias("opening_balance"))
    )


def live_balances(
    opening: DataFrame, transactions: DataFrame, closing_date: date
) -> DataFrame:
    """Per customer: the opening balance, plus credits less debits of the successful transactions after it.

    The opening balances are rows of the same aggregation, so a stream reads them once and never joins.
    """
    direction = col("debit_credit_flag")
    amount = col("transaction_amount")
    time = col("transaction_datetime")
    movements = (
        transactions.filter(time >= start_of_day(closing_date + timedelta(days=1)))
        .filter(
            is_successful()
            & direction.isin("CREDIT", "DEBIT")
            & col("customer_id").isNotNull()
        )
        .select(
            "customer_id",
            time,
            when(direction == "CREDIT", amount).otherwise(-amount).alias("movement"),
        )
    )
    return (
        opening.unionByName(movements, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            sum_money("opening_balance").alias("opening_balance"),
            sum_money(coalesce("opening_balance", "movement")).alias("current_balance"),
            count(time).alias("applied"),
            F.max(time).alias("last_updated"),
        )
    )
