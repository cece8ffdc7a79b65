"""Compare propensity with credit risk to check that high-propensity customers are not the highest-risk ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, when

from lendloom.functions.dates import month_start, previous_month_end
from lendloom.functions.measures import percent
from lendloom.operators.joins import lookup_join
from lendloom.operators.ranking import first_per_key
from lendloom.operators.timelines import join_earlier_or_same_month
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY

EARLY_WARNING = "ews"
DEVICE = "device"
BUREAU = "bureau"

# Business acceptance thresholds for a propensity model, as a percentage of each bin's customers.
TOP_BIN_HIGH_RISK_BELOW = 20
TOP_BIN_LOW_RISK_ABOVE = 50
SECOND_BIN_HIGH_RISK_BELOW = 15
OTHER_BINS_HIGH_RISK_AT_MOST = 30


def filter_early_warning_scores(risk_scores: DataFrame) -> DataFrame:
    return risk_scores.filter(col("model_name") == EARLY_WARNING)


def crosstab_by_month(scores: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Count customers by propensity bin and the risk bin from before the period's month, falling back to that month.

    If the matched month has several risk scores, the lowest is used as the most conservative.
    """
    tiebreak_cols = ["calibrated_score", "calibrated_score_bin"]
    risk_history = filter_early_warning_scores(risk_scores).select(
        "customer_id", month_start("scored_at").alias("month"), *tiebreak_cols
    )
    distinct_scores = scores.select(
        "customer_id", "period", "source", "propensity_score_bin", "flag_takeup"
    ).distinct()
    scores_with_month = distinct_scores.withColumn("month", month_start("period"))
    group_cols = [
        "period",
        "source",
        "match_tier",
        "propensity_score_bin",
        "calibrated_score_bin",
        "flag_takeup",
    ]
    return (
        join_earlier_or_same_month(
            scores_with_month, risk_history, ["customer_id"], tiebreak_cols
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("customers"))
    )


def crosstab_by_application(scores: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Count score rows by propensity bin and the latest risk bin for the same bureau application."""
    join_keys = ["customer_id", "appid"]
    newest_first = [desc("scored_at"), asc_nulls_last("calibrated_score_bin")]
    latest_risk = first_per_key(
        filter_early_warning_scores(risk_scores), join_keys, newest_first
    )
    score_counts = scores.groupBy(
        *join_keys, "period", "split_tagging", "propensity_score_bin", "flag_takeup"
    ).count()
    return (
        lookup_join(
            score_counts,
            latest_risk.select(*join_keys, "calibrated_score_bin"),
            join_keys,
        )
        .groupBy(
            "period",
            "split_tagging",
            "propensity_score_bin",
            "calibrated_score_bin",
            "flag_takeup",
        )
        .agg(F.sum("count").alias("score_rows"))
    )


def compute_risk_concentration(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each bin's risk status distribution at the month-end before scoring and check the thresholds."""
    score_bin = col("propensity_score_bin")
    high_pct = col("high_pct")
    low_pct = col("low_pct")
    within_thresholds = (
        when(
            score_bin == 9,
            (high_pct < TOP_BIN_HIGH_RISK_BELOW) & (low_pct > TOP_BIN_LOW_RISK_ABOVE),
        )
        .when(score_bin == 8, high_pct < SECOND_BIN_HIGH_RISK_BELOW)
        .otherwise(high_pct <= OTHER_BINS_HIGH_RISK_AT_MOST)
    )
    status = col("customer_risk_status")
    shares = [
        percent(count_if(status == level), count("*")).alias(f"{level.lower()}_pct")
        for level in ("HIGH", "MEDIUM", "LOW")
    ]
    return (
        scores.filter(score_bin.isNotNull())
        .select("source", "customer_id", "period", "propensity_score_bin")
        .distinct()
        .withColumn("business_date", previous_month_end("period"))
        .join(customers, CUSTOMER_DATE_KEY, "left")
        .groupBy("source", "propensity_score_bin")
        .agg(count("*").alias("scored"), *shares)
        .withColumn("passes", within_thresholds)
    )
