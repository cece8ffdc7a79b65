"""Diagnostics on the raw offer snapshots, for investigating unexpected take-up figures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff

from lendloom.functions.dates import as_date, format_year_month
from lendloom.functions.measures import share_pct
from lendloom.operators.sampling import sample_exactly
from lendloom.plans.customers.systems import APP, filter_by_system
from lendloom.plans.offers import rules

AUDIT_COLUMNS = [
    "loan_offer_id",
    "customer_id",
    "product_code",
    "created_at",
    "expires_at",
    "agreement_agreed_at",
]


def summarize_agreement_gaps(offers: DataFrame) -> DataFrame:
    """Count enabled offers by snapshot month and days since agreement. Offers with no agreement form null groups."""
    return (
        offers.filter(rules.is_enabled())
        .select("business_date", "loan_offer_id", "customer_id", "agreement_agreed_at")
        .distinct()
        .groupBy(
            format_year_month("business_date").alias("snapshot_month"),
            format_year_month("agreement_agreed_at").alias("agreement_month"),
            datediff("business_date", as_date("agreement_agreed_at")).alias(
                "days_diff"
            ),
        )
        .agg(
            count("*").alias("records"),
            count_distinct("customer_id").alias("customers"),
        )
        .withColumn("pct_of_month", share_pct("records", "snapshot_month"))
    )


def sample_offers_for_audit(
    offers: DataFrame, snapshot_date: date, size: int, seed: int
) -> DataFrame:
    """Randomly sample one date's enabled offers. Rows are deduplicated first so duplicates do not bias the sample."""
    population = offers.filter(
        (col("business_date") == snapshot_date) & rules.is_enabled()
    )
    return sample_exactly(
        population.select(AUDIT_COLUMNS).distinct(), "loan_offer_id", size, seed
    )


def summarize_by_creation_day(
    offers: DataFrame, customers: DataFrame, snapshot_date: date
) -> DataFrame:
    """Count the offers on ``snapshot_date`` by creation date, with the start date range of their app customers."""
    is_snapshot_date = col("business_date") == snapshot_date
    app_customers = filter_by_system(customers, APP).filter(is_snapshot_date)
    return (
        offers.filter(is_snapshot_date)
        .groupBy(as_date("created_at").alias("offer_date"), "customer_id")
        .agg(count_distinct("loan_offer_id").alias("offers"))
        .join(app_customers, "customer_id", "left")
        .groupBy("offer_date")
        .agg(
            F.sum("offers").alias("offers"),
            count("customer_id").alias("customers"),
            count("customer_source").alias("app_customers"),
            F.min("customer_start_date").alias("earliest_customer_start"),
            F.max("customer_start_date").alias("latest_customer_start"),
        )
    )
