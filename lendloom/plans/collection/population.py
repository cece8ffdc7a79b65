"""The study population: loans, their first-month outcome, and borrower attributes as of origination."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, max_by, min_by, struct, when

from lendloom.functions.dates import (
    as_date,
    format_year_month,
    previous_month_end,
    same_month,
)
from lendloom.functions.labels import first_match
from lendloom.functions.measures import any_row_matches, to_flag
from lendloom.functions.ordering import nulls_last_key, descending_time_key
from lendloom.operators.timelines import as_of_join
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY
from lendloom.plans.scores.risk import BUREAU, DEVICE, EARLY_WARNING

STUDY_PRODUCTS = ("DL06", "DL08")

# Inclusive range of facility start dates covered by the study.
STUDY_PERIOD = (date(2024, 10, 2), date(2025, 10, 31))

Period = tuple[date, date]

POPULATION_COLUMNS = [
    "deal_reference",
    "customer_id",
    "facility_start_date",
    "cohort_month",
    "due_date",
    "day_maturity",
    "plafond",
    "flag_bad_customer",
    "acct_3dpd_max",
    "payment_outcome",
]

# Maps each origination score to its source model and column.
ORIGINATION_SCORES = {
    "ews_score": (EARLY_WARNING, "calibrated_score"),
    "device_score": (DEVICE, "calibrated_score"),
    "risk_group": (BUREAU, "calibrated_score_bin"),
}


def build_study_population(
    loans: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return one row per loan drawn in its facility's first month.

    Loan terms come from the latest month-on-book (MOB) 0 snapshot and the outcome from the MOB 1 snapshots, both in
    a single aggregation. A loan that has not reached MOB 1 is not flagged as bad, and its outcome is 'Unknown'.
    """
    terms = struct(
        "lfs_customer_id",
        "deal_type",
        "start_date",
        "facility_start_date",
        "first_due_date",
        "maturity_date",
        "plafond",
    )
    mob = col("mob")
    dpd_flag = col("acct_3dpd_max")
    return (
        loans.filter(mob.isin(0, 1))
        .groupBy("deal_reference")
        .agg(
            max_by(terms, when(mob == 0, col("business_date"))).alias("terms"),
            to_flag(any_row_matches((mob == 1) & (dpd_flag == 1))).alias(
                "flag_bad_customer"
            ),
            max_by(dpd_flag, when(mob == 1, col("business_date"))).alias(
                "acct_3dpd_max"
            ),
        )
        .select("*", "terms.*")
        .filter(
            col("deal_type").isin(*STUDY_PRODUCTS)
            & col("facility_start_date").between(*period)
            & same_month("start_date", "facility_start_date")
        )
        .select(
            "deal_reference",
            col("lfs_customer_id").alias("customer_id"),
            "facility_start_date",
            format_year_month("facility_start_date").alias("cohort_month"),
            col("first_due_date").alias("due_date"),
            dayofmonth("maturity_date").alias("day_maturity"),
            "plafond",
            "flag_bad_customer",
            "acct_3dpd_max",
            first_match(
                {"Paid": dpd_flag == 0, "Delinquent": dpd_flag > 0}, "Unknown"
            ).alias("payment_outcome"),
        )
    )


def with_partner(population: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the acquisition partner from the customer snapshot at the month-end before the facility opened."""
    partners = customers.select(*CUSTOMER_DATE_KEY, "partner_name")
    columns = population.columns
    columns.insert(columns.index("plafond") + 1, "partner_name")
    return (
        population.withColumn(
            "business_date", previous_month_end("facility_start_date")
        )
        .join(partners, CUSTOMER_DATE_KEY, "left")
        .select(columns)
    )


def with_origination_scores(population: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Add ``ORIGINATION_SCORES``: each model's latest score as of the facility start date."""
    score = col("calibrated_score")
    sort_key = nulls_last_key(
        descending_time_key("scored_at"), -score.cast("bigint"), "calibrated_score_bin"
    )
    # Wrap each value in a struct so that a null score still supersedes earlier scores.
    latest_scores = {
        name: min_by(struct(column), when(col("model_name") == model, sort_key))
        for name, (model, column) in ORIGINATION_SCORES.items()
    }
    score_history = risk_scores.withColumn("facility_start_date", as_date("scored_at"))
    loans = as_of_join(
        population, score_history, ["customer_id"], "facility_start_date", latest_scores
    )
    return loans.withColumns(
        {name: col(name)[column] for name, (_, column) in ORIGINATION_SCORES.items()}
    )
