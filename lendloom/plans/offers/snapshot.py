"""The month-end offer base snapshot and the alternative ways to classify offers as new or carried over."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, when, year

from lendloom.defaults import REPORTING_START
from lendloom.functions.dates import (
    is_month_end,
    is_report_date,
    calendar_month_diff,
    same_month,
)
from lendloom.functions.labels import band, first_match
from lendloom.functions.measures import to_flag
from lendloom.functions.ordering import descending_time_key
from lendloom.operators.ranking import max_per_key_with_ties
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY
from lendloom.plans.offers import rules

# Inclusive upper bound of each age tier; higher ages fall into '>50'.
AGE_TIERS = {
    "<21": 20,
    "21-25": 25,
    "26-30": 30,
    "31-35": 35,
    "36-40": 40,
    "41-45": 45,
    "46-50": 50,
}


def _filter_enabled_on_report_dates(
    offers: DataFrame, as_of: date, since: date
) -> DataFrame:
    return offers.filter(
        rules.is_enabled()
        & col("customer_id").isNotNull()
        & (col("business_date") >= since)
        & is_report_date("business_date", as_of)
    )


def _get_latest_offers(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Return the terms of the latest offers per key, ordered by ``created_at`` then ``updated_at``."""
    offer_terms = offers.select(
        "business_date",
        "loan_offer_id",
        "customer_id",
        "product_code",
        "risk_bracket",
        "created_at",
        "updated_at",
        rules.offered_limit().alias("limit_offer"),
        rules.key_date("created_at", "expires_at").alias("key_date"),
        "source",
    )
    return max_per_key_with_ties(offer_terms, keys, ["created_at", "updated_at"]).drop(
        "updated_at"
    )


def build_base_snapshot(
    offers: DataFrame, as_of: date, since: date = REPORTING_START
) -> DataFrame:
    """Return each customer's latest open, enabled offer on every report date, keeping ties."""
    candidates = _filter_enabled_on_report_dates(offers, as_of, since).filter(
        rules.is_open_in_month()
    )
    source = when(rules.is_carried_over("created_at"), rules.CARRY_OVER).otherwise(
        rules.NEW
    )
    return _get_latest_offers(
        candidates.withColumn("source", source), CUSTOMER_DATE_KEY
    )


def with_demographics(
    snapshot: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Add ``age`` in calendar years and ``age_tier``. Offers with no customer record for their date are dropped."""
    ages = customers.select(
        *CUSTOMER_DATE_KEY, (as_of.year - year("date_of_birth")).alias("age")
    )
    return snapshot.join(ages, CUSTOMER_DATE_KEY).withColumn(
        "age_tier", band("age", AGE_TIERS, ">50", "Unknown")
    )


def get_created_or_renewed_offers(
    offers: DataFrame, as_of: date, since: date = REPORTING_START
) -> DataFrame:
    """Return the latest offer created and the latest renewed in the report month, per customer and report date."""
    created_in_month = same_month("created_at", "business_date")
    renewed_in_month = ~created_in_month & same_month("updated_at", "business_date")
    classified_offers = (
        _filter_enabled_on_report_dates(offers, as_of, since)
        .withColumn(
            "source",
            first_match(
                {rules.NEW: created_in_month, rules.CARRY_OVER: renewed_in_month}
            ),
        )
        .filter(col("source").isNotNull())
    )
    return _get_latest_offers(classified_offers, [*CUSTOMER_DATE_KEY, "source"])


def build_continuity_flags(
    offers: DataFrame, as_of: date, since: date = REPORTING_START
) -> DataFrame:
    """Flag a customer's oldest enabled offer as new unless they had the same product a month earlier."""
    oldest_first = [
        col("created_at").isNull(),
        descending_time_key("created_at"),
        "updated_at",
    ]
    enabled_offers = _filter_enabled_on_report_dates(offers, as_of, since)
    offer_dates = enabled_offers.select(
        *CUSTOMER_DATE_KEY, "product_code", "created_at", "updated_at"
    )
    # At most one row per report date in each window partition.
    history_window = Window.partitionBy("customer_id", "product_code").orderBy(
        "business_date"
    )
    return (
        max_per_key_with_ties(offer_dates, CUSTOMER_DATE_KEY, oldest_first)
        .select("customer_id", "product_code", "business_date")
        .distinct()
        .withColumn("previous_date", lag("business_date").over(history_window))
        .withColumn(
            "is_new_offer",
            1 - to_flag(calendar_month_diff("previous_date", "business_date") == 1),
        )
    )


def compute_cohort_sizes(offers: DataFrame) -> DataFrame:
    """Count the open offers per month-end, split into new, carried over, and renewed within that month."""
    candidates = offers.filter(
        is_month_end("business_date") & rules.is_unblocked() & rules.is_open_in_month()
    )
    offer_dates = candidates.select(
        *CUSTOMER_DATE_KEY, "loan_offer_id", "created_at", "updated_at", "expires_at"
    )
    is_carry_over = rules.is_carried_over("created_at")
    return (
        max_per_key_with_ties(
            offer_dates, CUSTOMER_DATE_KEY, ["created_at", "expires_at"]
        )
        .groupBy("business_date")
        .agg(
            count("*").alias("total_active_offers"),
            count_distinct("customer_id").alias("customers"),
            count_if(~is_carry_over).alias("new_offers"),
            count_if(is_carry_over).alias("carry_over_offers"),
            count_if(is_carry_over & same_month("updated_at", "business_date")).alias(
                "renewed_offers"
            ),
        )
    )
