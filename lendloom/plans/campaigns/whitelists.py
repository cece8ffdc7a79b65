"""Merge and profile the three underwriting feeds, and find duplicate listings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from lendloom.defaults import REPORTING_START
from lendloom.functions.dates import format_year_month, month_start
from lendloom.functions.measures import any_row_matches, percent
from lendloom.functions.ordering import nulls_last_key
from lendloom.functions.text import extract

# The feeds in order of precedence: regular, credit test, weekly.
REGULAR, CREDIT_TEST, WEEKLY = FEEDS = ("BAU", "CT", "Weekly")

PASSED_STEP_NUMBER = 99
PASSED_STEP = f"{PASSED_STEP_NUMBER}. Passed Underwriting Waterfall"


def _passed_underwriting() -> Column:
    return col("waterfall_failure_step") == PASSED_STEP


def _is_uploaded() -> Column:
    return col("flag_offer_upload") == "Yes"


def _filter_whitelists(whitelists: DataFrame, since: date) -> DataFrame:
    return whitelists.filter(
        (col("business_date") >= since) & col("customer_id").isNotNull()
    )


def build_daily_segments(
    whitelists: DataFrame, since: date = REPORTING_START
) -> DataFrame:
    """Select one campaign segment per customer and listing date in a single pass over all feeds.

    A customer in a credit test on that date is excluded from the regular campaign, unless the test rejected them.
    """
    feed = col("feed")
    detail_columns = ["category", "risk_group", "ews_calibrated_scores_bin"]

    def select_listing(feed_name: str) -> Column:
        is_eligible = (feed == feed_name) & _passed_underwriting() & _is_uploaded()
        return min_by(
            struct("feed", *detail_columns),
            when(is_eligible, nulls_last_key(*detail_columns)),
        )

    in_credit_test = any_row_matches(feed == CREDIT_TEST) & ~any_row_matches(
        (feed == CREDIT_TEST) & ~_passed_underwriting()
    )
    regular_listing = when(~in_credit_test, select_listing(REGULAR))
    segment = col("winner.feed")
    return (
        _filter_whitelists(whitelists, since)
        .groupBy("business_date", "customer_id")
        .agg(
            coalesce(
                regular_listing, select_listing(CREDIT_TEST), select_listing(WEEKLY)
            ).alias("winner")
        )
        .filter(col("winner").isNotNull())
        .select(
            "business_date",
            "customer_id",
            segment.alias("campaign_segment"),
            when(segment == REGULAR, REGULAR)
            .otherwise(col("winner.category"))
            .alias("campaign_category"),
            "winner.risk_group",
            when(segment != WEEKLY, col("winner.ews_calibrated_scores_bin")).alias(
                detail_columns[-1]
            ),
        )
    )


def profile_feeds(whitelists: DataFrame, since: date = REPORTING_START) -> DataFrame:
    """Count rows, distinct customers, underwriting passes and uploads per feed and month."""
    return (
        whitelists.filter(col("business_date") >= since)
        .groupBy("feed", format_year_month("business_date").alias("list_month"))
        .agg(
            count("*").alias("total_records"),
            count_distinct("customer_id").alias("unique_customers"),
            count_if(_passed_underwriting()).alias("passed"),
            count_if(_is_uploaded()).alias("offer_uploaded"),
            count_if(_passed_underwriting() & _is_uploaded()).alias(
                "passed_and_uploaded"
            ),
        )
    )


def find_duplicate_listings(
    whitelists: DataFrame, since: date = REPORTING_START
) -> DataFrame:
    """Find customers with multiple eligible rows in a month, flagged as ``conflicting`` if the feeds differ."""
    # Use a day-of-month bitmask to count distinct dates without a second shuffle.
    day_bitmask = bit_or(expr("shiftleft(1L, day(business_date))"))
    return (
        _filter_whitelists(whitelists, since)
        .filter(_passed_underwriting() & _is_uploaded())
        .groupBy("customer_id", format_year_month("business_date").alias("list_month"))
        .agg(
            count("*").alias("row_count"),
            bit_count(day_bitmask).cast("bigint").alias("list_dates"),
            sort_array(collect_set("feed")).alias("segments"),
        )
        .filter(col("row_count") > 1)
        .withColumn("conflicting", size("segments") > 1)
    )


def build_underwriting_waterfall(
    whitelists: DataFrame, offers: DataFrame, since: date = REPORTING_START
) -> DataFrame:
    """Per run and step, count the customers entering, those exiting there, and exits with an offer that month."""
    step = col("step")
    run_keys = ["business_date", "feed"]
    offer_months = offers.select(
        "customer_id", month_start("business_date").alias("month")
    ).distinct()
    # A run has at most 100 steps, so the window partitions stay small.
    entering_count = F.sum("customers").over(
        Window.partitionBy(*run_keys).orderBy(step.desc())
    )
    return (
        _filter_whitelists(whitelists, since)
        .groupBy(*run_keys, "customer_id")
        .agg(
            F.min(
                extract("waterfall_failure_step", r"\A([0-9]{2})\.").cast("int")
            ).alias("step")
        )
        .filter(step.isNotNull())
        .withColumn("month", month_start("business_date"))
        .join(
            offer_months.withColumn("offered", lit(True)),
            ["customer_id", "month"],
            "left",
        )
        .groupBy(*run_keys, step)
        .agg(
            count("*").alias("customers"),
            count("offered").alias("customers_with_offer"),
        )
        .select(
            *run_keys,
            step,
            "customers",
            entering_count.alias("entering"),
            when(
                step != PASSED_STEP_NUMBER, percent("customers", entering_count)
            ).alias("rejection_pct"),
            "customers_with_offer",
        )
    )
