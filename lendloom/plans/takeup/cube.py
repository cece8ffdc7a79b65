"""Aggregate offer take-up by any combination of dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, format_string, lit, when

from lendloom.defaults import REPORTING_START
from lendloom.functions.dates import format_year_month
from lendloom.functions.labels import first_match, add_sort_prefix
from lendloom.functions.measures import (
    any_row_matches,
    sum_money,
    percent,
    rounded_percent,
)
from lendloom.plans.campaigns.attribution import SEGMENTS
from lendloom.plans.campaigns.whitelists import CREDIT_TEST
from lendloom.plans.offers.rules import CARRY_OVER, NEW
from lendloom.plans.scores.attachment import TIERS
from lendloom.plans.takeup.disbursements import (
    aggregate_disbursements,
    with_disbursement,
)

SUMMARY_DIMENSIONS = ["offer_month", "source", "campaign_segment"]
CUBE_DIMENSIONS = [
    *SUMMARY_DIMENSIONS,
    "campaign_category",
    "product_code",
    "risk_bracket",
    "limit_tier",
    "propensity_score_bin",
    "propensity_tier",
]

# The order in which the dashboard lists the values of each dimension.
DISPLAY_ORDER = {
    "source": (NEW, CARRY_OVER),
    "campaign_segment": SEGMENTS,
    "product_code": ("DL08", "DL06", "DL09"),
    "risk_bracket": ("L", "LM", "M", "MH", "H", "NO_BUREAU"),
    "limit_tier": ("<5M", "5-10M", "10-20M", ">20M"),
    "propensity_tier": TIERS,
}


def limit_tier() -> Column:
    limit = col("limit_offer")
    tiers = {
        "<5M": limit < 5_000_000,
        "5-10M": limit <= 10_000_000,
        "10-20M": limit <= 20_000_000,
        ">20M": limit.isNotNull(),
    }
    return first_match(tiers, "Unknown")


def offer_outcomes(
    offers: DataFrame, loans: DataFrame, since: date = REPORTING_START
) -> DataFrame:
    """Join each offer to its disbursement and add ``offer_month`` and ``limit_tier``."""
    outcomes = with_disbursement(offers, aggregate_disbursements(loans, since))
    return outcomes.withColumns(
        {"offer_month": format_year_month("key_date"), "limit_tier": limit_tier()}
    )


def filter_completed_months(
    outcomes: DataFrame, as_of: date, since: date = REPORTING_START
) -> DataFrame:
    """Keep outcomes from ``since`` onwards, excluding the current month because its offers can still be taken up."""
    return outcomes.filter(
        (col("key_date") >= since) & (col("key_date") < as_of.replace(day=1))
    )


def aggregate_takeup(outcomes: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate offered and disbursed customers, limits and take-up rates. Customer counts are distinct per cell.

    Pre-aggregating to one row per customer yields both distinct counts from a single shuffle of the offers.
    """
    is_disbursed = col("flag_disburse") == 1
    per_customer = outcomes.groupBy(*dimensions, "customer_id").agg(
        F.sum("limit_offer").alias("offered"),
        F.sum(when(is_disbursed, col("limit_offer"))).alias("taken"),
        any_row_matches(is_disbursed).alias("took_up"),
    )
    return with_rates(
        per_customer.groupBy(*dimensions).agg(
            count("*").alias("total_customers"),
            sum_money("offered").alias("total_limit"),
            count_if("took_up").alias("customers_disbursed"),
            sum_money("taken").alias("total_limit_disbursed"),
        )
    )


def with_rates(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {
            "take_up_rate_pct_by_customer": rounded_percent(
                "customers_disbursed", "total_customers"
            ),
            "take_up_rate_pct_by_limit": rounded_percent(
                "total_limit_disbursed", "total_limit"
            ),
        }
    )


def compute_customer_overcount(outcomes: DataFrame) -> DataFrame:
    """Compare customer counts summed across cube cells with the distinct customer count, per month."""
    return (
        outcomes.groupBy(*CUBE_DIMENSIONS, "customer_id")
        .agg(F.max("flag_disburse").alias("disbursed"))
        .groupBy("offer_month", "customer_id")
        .agg(count("*").alias("cells"), F.sum("disbursed").alias("disbursed_cells"))
        .groupBy("offer_month")
        .agg(
            count("*").alias("customers"),
            F.sum("cells").alias("summed_customers"),
            count_if(col("disbursed_cells") > 0).alias("customers_disbursed"),
            F.sum("disbursed_cells").alias("summed_customers_disbursed"),
        )
        .withColumn(
            "overcount_pct",
            percent(col("summed_customers") - col("customers"), "customers"),
        )
    )


def _sort_label(dimension: str) -> Column | None:
    value = col(dimension)
    if dimension == "propensity_score_bin":
        return when(value.isNull(), "99.No Score").otherwise(
            format_string("%02d.Bin %d", value, value)
        )
    if dimension == "campaign_category":
        # Each credit test is a separate category, but all use the credit test segment's sort prefix.
        test_label = concat(lit(f"{SEGMENTS.index(CREDIT_TEST) + 1}."), value)
        return when(value.startswith(f"{CREDIT_TEST} "), test_label).otherwise(
            add_sort_prefix(value, SEGMENTS)
        )
    return (
        add_sort_prefix(value, DISPLAY_ORDER[dimension])
        if dimension in DISPLAY_ORDER
        else None
    )


def with_sort_labels(report: DataFrame) -> DataFrame:
    """Add a ``<dimension>_sorted`` label column after each dimension that has a business sort order."""
    columns = []
    for name in report.columns:
        columns.append(name)
        if (label := _sort_label(name)) is not None:
            columns.append(label.alias(f"{name}_sorted"))
    return report.select(*columns)


def drop_sort_labels(report: DataFrame) -> DataFrame:
    return report.drop(*[name for name in report.columns if name.endswith("_sorted")])
