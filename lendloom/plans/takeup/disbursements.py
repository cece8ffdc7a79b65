"""Match offers to subsequent loan disbursements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lendloom.defaults import REPORTING_START
from lendloom.functions.dates import month_start
from lendloom.functions.measures import MONEY_TYPE, to_flag, rounded_ratio
from lendloom.operators.ranking import first_per_key
from lendloom.operators.timelines import find_earliest_entry, with_timeline

# Overdraft, instalment and open-market loans, which the bank lends directly.
DIRECT_PRODUCTS = ("DL06", "DL08", "DL09")


def aggregate_disbursements(
    loans: DataFrame, since: date = REPORTING_START
) -> DataFrame:
    """Sum disbursements by customer, product and facility start date, using each loan's latest first-month snapshot."""
    first_month_loans = loans.filter(
        (col("mob") == 0) & (col("business_date") >= since)
    )
    return (
        first_per_key(first_month_loans, ["deal_reference"], [desc("business_date")])
        .filter(
            col("deal_type").isin(*DIRECT_PRODUCTS)
            & (col("facility_start_date") >= since)
        )
        .groupBy(
            col("lfs_customer_id").alias("customer_id"),
            "deal_type",
            "facility_start_date",
        )
        .agg(
            F.sum("plafond").cast(MONEY_TYPE).alias("plafond"),
            F.max("plafond_facility").alias("plafond_facility"),
        )
    )


def with_disbursement(offers: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Add the first disbursement after each offer's key date in the same month, and its limit utilisation."""
    join_keys = ["customer_id", "month"]
    # Each key has at most one row per day and product, so a single shuffle is enough to build the timeline.
    history = disbursements.withColumn(
        "month", month_start("facility_start_date")
    ).repartition(*join_keys)
    offers_with_month = offers.withColumn("month", month_start("key_date"))
    return (
        with_timeline(
            offers_with_month,
            history,
            join_keys,
            "facility_start_date",
            ["deal_type"],
            shuffle_by=["customer_id"],
        )
        .withColumn(
            "match",
            find_earliest_entry(
                lambda entry: entry["facility_start_date"] > col("key_date")
            ),
        )
        .select(
            *offers.columns,
            to_flag(col("match").isNotNull()).alias("flag_disburse"),
            "match.facility_start_date",
            "match.plafond",
            "match.plafond_facility",
            rounded_ratio("match.plafond", "match.plafond_facility").alias(
                "util_first"
            ),
        )
    )
