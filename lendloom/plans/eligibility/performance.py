"""Take-up metrics for the eligible-offer panel, by cohort, balance and prior score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, when

from lendloom.functions.dates import month_start, previous_month_end
from lendloom.functions.measures import mean, percent
from lendloom.operators.timelines import join_earlier_or_same_month
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY


def summarize_cohort_performance(panel: DataFrame) -> DataFrame:
    """Compute the take-up rate and average days to take-up per month-end, for new and carried-over offers."""
    days_to_takeup = when(
        col("flag_takeup") == 1, datediff("start_date", "created_date")
    )
    return panel.groupBy("business_date", "is_carry_over_offer").agg(
        count("*").alias("total_offers"),
        count_distinct("id_number").alias("persons"),
        F.sum("flag_takeup").alias("total_takeup"),
        percent(F.sum("flag_takeup"), count("*")).alias("takeup_rate_pct"),
        avg(days_to_takeup).alias("avg_days_to_takeup"),
    )


def summarize_takeup_by_balance(panel: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate take-up by the customer's balance tier and risk status as of the previous month-end."""
    return (
        panel.withColumn("business_date", previous_month_end("business_date"))
        .join(customers, CUSTOMER_DATE_KEY, "left")
        .groupBy(
            "is_carry_over_offer", "balance_tier_description", "customer_risk_status"
        )
        .agg(
            count("*").alias("offers"),
            F.sum("flag_takeup").alias("takeups"),
            percent(F.sum("flag_takeup"), count("*")).alias("takeup_rate_pct"),
            mean("total_balance").alias("avg_balance"),
        )
    )


def summarize_carry_over_by_first_score(
    panel: DataFrame, scores: DataFrame, iteration: str
) -> DataFrame:
    """Count carried-over offers by outcome and the customer's last score bin from the new-offer model."""
    tiebreak_columns = ["propensity_score_bin", "split_tagging"]
    score_history = scores.filter(
        (col("model_iteration") == iteration) & col("propensity_score_bin").isNotNull()
    ).select("customer_id", month_start("period").alias("month"), *tiebreak_columns)
    carry_over_offers = panel.filter(col("is_carry_over_offer") == 1).withColumn(
        "month", month_start("business_date")
    )
    return (
        join_earlier_or_same_month(
            carry_over_offers, score_history, ["customer_id"], tiebreak_columns
        )
        .groupBy(
            "business_date",
            "match_tier",
            "split_tagging",
            "propensity_score_bin",
            "flag_takeup",
        )
        .agg(count("*").alias("customers"))
    )
