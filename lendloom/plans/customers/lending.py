"""Lending summary per customer with an offer. Each source is reduced to one row per customer before joining."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    max_by,
    struct,
    when,
    zeroifnull,
)

from lendloom.functions.dates import start_of_day
from lendloom.functions.measures import any_row_matches, to_money, safe_divide
from lendloom.operators.ranking import first_per_key
from lendloom.plans.journeys.applications import (
    APPROVED_STATUSES,
    extract_application_events,
)
from lendloom.plans.offers.rules import offered_limit

APPLICATION_COUNT_COLUMNS = [
    "applications",
    "approved_applications",
    "rejected_applications",
]
LOAN_COUNT_COLUMNS = ["loans", "active_loans", "closed_loans"]


def build_lending_summary(
    offers: DataFrame, events: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Enrich each customer's latest offer with applications, loans, limit utilisation and maximum days past due."""
    drawn_amount = to_money("loan_amount_sum")
    active_amount = to_money("active_amount_sum")
    latest_offers = _get_latest_offers(offers, as_of)
    return (
        latest_offers.join(_aggregate_applications(events), "customer_id", "left")
        .join(_aggregate_loans(loans), "customer_id", "left")
        .select(
            *latest_offers.columns,
            *[
                zeroifnull(name).alias(name)
                for name in APPLICATION_COUNT_COLUMNS + LOAN_COUNT_COLUMNS
            ],
            "first_loan_date",
            "last_loan_date",
            "loan_amount_max",
            drawn_amount.alias("loan_amount_sum"),
            active_amount.alias("active_amount_sum"),
            safe_divide(drawn_amount, "limit_offer").alias("all_time_utilisation"),
            safe_divide(active_amount, "limit_offer").alias("active_utilisation"),
            "max_dpd",
        )
    )


def _get_latest_offers(offers: DataFrame, as_of: date) -> DataFrame:
    newest_first = [desc("business_date"), desc("created_at"), "loan_offer_id"]
    return first_per_key(
        offers.filter(col("customer_id").isNotNull()), ["customer_id"], newest_first
    ).select(
        "customer_id",
        "loan_offer_id",
        "product_code",
        "risk_bracket",
        offered_limit().alias("limit_offer"),
        (col("expires_at") < start_of_day(as_of)).alias("is_expired"),
    )


def _aggregate_applications(events: DataFrame) -> DataFrame:
    """Count distinct applications per customer. An application can count as both approved and rejected."""
    is_approval = col("status").isin(*APPROVED_STATUSES)
    is_rejection = col("status") == "REJECTED"
    return (
        extract_application_events(events)
        .dropna(subset=["customer_id", "application_id"])
        .groupBy("customer_id", "application_id")
        .agg(
            any_row_matches(is_approval).alias("approved"),
            any_row_matches(is_rejection).alias("rejected"),
        )
        .groupBy("customer_id")
        .agg(count("*"), count_if("approved"), count_if("rejected"))
        .toDF("customer_id", *APPLICATION_COUNT_COLUMNS)
    )


def _aggregate_loans(loans: DataFrame) -> DataFrame:
    """Aggregate loans by the customer on their latest snapshot, taking maximum days past due over all snapshots."""
    loan_state = struct(
        col("lfs_customer_id").alias("customer_id"), "status", "start_date", "plafond"
    )
    is_active = col("status") == "ACTIVE"
    return (
        loans.groupBy("deal_reference")
        .agg(
            max_by(loan_state, "business_date").alias("newest"),
            F.max("days_past_due").alias("max_dpd"),
        )
        .select("newest.*", "max_dpd")
        .groupBy("customer_id")
        .agg(
            count("*").alias("loans"),
            count_if(is_active).alias("active_loans"),
            count_if(col("status") == "CLOSED").alias("closed_loans"),
            F.min("start_date").alias("first_loan_date"),
            F.max("start_date").alias("last_loan_date"),
            F.max("plafond").alias("loan_amount_max"),
            F.sum("plafond").alias("loan_amount_sum"),
            F.sum(when(is_active, col("plafond"))).alias("active_amount_sum"),
            F.max("max_dpd").alias("max_dpd"),
        )
    )
