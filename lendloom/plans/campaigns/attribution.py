"""Attribute offers to campaigns. Whitelist dates often differ from the offer date by a month or two."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from lendloom.functions.dates import month_start
from lendloom.functions.labels import first_match
from lendloom.functions.measures import share_pct
from lendloom.operators.timelines import join_nearby_months
from lendloom.plans.campaigns.whitelists import FEEDS

OPEN_MARKET = "Open Market"
PAYROLL = "Employee and Partner Payroll"
UNKNOWN = "Unknown"
SEGMENTS = (*FEEDS, OPEN_MARKET, PAYROLL, UNKNOWN)

OPEN_MARKET_PRODUCT = "DL09"
UNKNOWN_ALERT_PCT = 20

# Month offsets from the offer month, in lookup order, mapped to their report labels.
LOOKBACK_OFFSETS = {
    0: "same_month",
    -1: "previous_month",
    1: "next_month",
    -2: "two_months_back",
}

CAMPAIGN_COLUMNS = [
    "campaign_segment",
    "campaign_category",
    "risk_group",
    "ews_calibrated_scores_bin",
    "matched_offset",
]


def with_campaign(
    offers: DataFrame,
    segments: DataFrame,
    offsets: Sequence[int] = tuple(LOOKBACK_OFFSETS),
) -> DataFrame:
    """Add ``CAMPAIGN_COLUMNS`` to each offer. Offers with no whitelist match are assigned by product.

    A null category is filled from another month or by product, and stays flagged in ``listed_without_category``.
    """
    segments = segments.withColumn(
        "listed_without_category", col("campaign_category").isNull()
    )
    # A customer has at most one segment per date, so a single shuffle by customer covers the whole timeline.
    listings = segments.repartition("customer_id").withColumn(
        "month", month_start("business_date")
    )
    precedence = array_position(lit(list(FEEDS)), col("campaign_segment"))
    product = col("product_code")
    fallback = first_match(
        {OPEN_MARKET: product == OPEN_MARKET_PRODUCT, UNKNOWN: product.isNull()},
        PAYROLL,
    )
    return (
        join_nearby_months(
            offers.withColumn("month", month_start("business_date")),
            listings.withColumnRenamed("business_date", "listed_on"),
            ["customer_id"],
            offsets,
            prefer=[precedence, desc("listed_on")],
        )
        .withColumns(
            {
                name: coalesce(name, fallback)
                for name in ("campaign_segment", "campaign_category")
            }
        )
        .drop("month", "listed_on")
    )


def summarize_campaign_mix(attributed_offers: DataFrame) -> DataFrame:
    """Compute the customer share and the matches at each lookback offset, per date and segment."""
    offset = col("matched_offset")
    exceeds_threshold = share_pct("offers", "business_date") > UNKNOWN_ALERT_PCT
    return (
        attributed_offers.groupBy(
            "business_date", "campaign_segment", "customer_id", "matched_offset"
        )
        .agg(count("*").alias("offers"))
        .groupBy("business_date", "campaign_segment")
        .agg(
            F.sum("offers").alias("offers"),
            count("*").alias("customers"),
            share_pct(count("*"), "business_date").alias("pct_of_date"),
            *[
                count_if(offset == months).alias(f"found_{name}")
                for months, name in LOOKBACK_OFFSETS.items()
            ],
            count_if(offset.isNull()).alias("not_found"),
        )
        .withColumn(
            "unknown_alert", (col("campaign_segment") == UNKNOWN) & exceeds_threshold
        )
    )


def summarize_category_mix(attributed_offers: DataFrame) -> DataFrame:
    """Count customers per date, segment and category, and how many had a null category in their matched listing."""
    uncategorized_customer_id = when(col("listed_without_category"), col("customer_id"))
    return (
        attributed_offers.groupBy(
            "business_date", "campaign_segment", "campaign_category"
        )
        .agg(
            count_distinct("customer_id").alias("customers"),
            count_distinct(uncategorized_customer_id).alias(
                "customers_without_category"
            ),
        )
        .withColumn(
            "pct_of_segment",
            share_pct("customers", "business_date", "campaign_segment"),
        )
    )
