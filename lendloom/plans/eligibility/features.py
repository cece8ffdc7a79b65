"""Point-in-time features for the take-up models. To avoid leakage, they use only data available at offer time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    last_day,
    lit,
    stddev_samp,
    when,
)

from lendloom.functions.dates import as_date, previous_month_end, calendar_year_diff
from lendloom.functions.measures import mean, safe_divide, total
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY
from lendloom.plans.deposits.ledgers import core_accounts, is_successful
from lendloom.plans.eligibility.panel import PANEL_KEY

FEATURE_MONTHS = 3
MAIN_ACCOUNT = "Main Account"


def _aggregate_monthly_activity(
    balances: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate the main-account balance and the month's bill payments per customer and month-end."""
    main_accounts = core_accounts(balances).filter(col("account_type") == MAIN_ACCOUNT)
    payment_date = as_date("transaction_datetime")
    bills = transactions.filter(
        is_successful() & (col("transaction_category") == "BILL")
    ).select(
        "customer_id",
        last_day(payment_date).alias("month_end"),
        payment_date.alias("bill_date"),
    )
    return (
        main_accounts.select(
            "customer_id", col("full_date").alias("month_end"), "total_balance"
        )
        .unionByName(bills, allowMissingColumns=True)
        .groupBy("customer_id", "month_end")
        .agg(
            F.sum("total_balance").alias("balance"),
            count("bill_date").alias("bills"),
            F.max("bill_date").alias("last_bill"),
        )
    )


def build_training_set(
    panel: DataFrame,
    customers: DataFrame,
    balances: DataFrame,
    transactions: DataFrame,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Return each new offer's label with profile, balance and bill features as of the previous month-end.

    ``months`` selects the offer months, each given as any date in that month. Defaults to all months in the panel.
    """
    offers = panel.filter(col("is_carry_over_offer") == 0)
    activity = _aggregate_monthly_activity(balances, transactions)
    if months is not None:
        offers = offers.filter(
            col("business_date").isin([last_day(lit(month)) for month in months])
        )
        lookback_dates = [
            last_day(add_months(lit(month), -offset - 1))
            for month in months
            for offset in range(FEATURE_MONTHS)
        ]
        activity = activity.filter(col("month_end").isin(lookback_dates))
        customers = customers.filter(col("business_date").isin(lookback_dates))

    profiles = customers.select(
        "customer_id",
        col("business_date").alias("feature_date"),
        "gender",
        "occupation",
        calendar_year_diff("date_of_birth", "business_date").alias("age"),
    )
    month_ends = array(
        *[
            last_day(add_months("feature_date", -offset))
            for offset in range(FEATURE_MONTHS)
        ]
    )
    latest_balance = F.max(
        when(col("month_end") == col("feature_date"), col("balance"))
    )
    return (
        offers.withColumn("feature_date", previous_month_end("business_date"))
        .join(profiles, ["customer_id", "feature_date"])
        .withColumn("month_end", explode(month_ends))
        .join(activity, ["customer_id", "month_end"], "left")
        .groupBy(
            *PANEL_KEY, "feature_date", "flag_takeup", "gender", "occupation", "age"
        )
        .agg(
            mean("balance").alias("balance_avg_3m"),
            stddev_samp("balance").alias("balance_stdev_3m"),
            safe_divide(latest_balance, mean("balance")).alias("balance_ratio"),
            total("bills").alias("bill_count_3m"),
            datediff("feature_date", F.max("last_bill")).alias("days_since_bill"),
        )
    )


def build_offer_history(panel: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the customer's running offer count, prior rejection count and score trend for each panel row."""
    monthly_bins = scores.groupBy(
        "customer_id", last_day("period").alias("business_date")
    ).agg(F.max("propensity_score_bin").alias("scores_bin"))
    # The panel has one row per customer and month-end, which bounds the size of each window partition.
    customer_window = Window.partitionBy("customer_id").orderBy("business_date")
    running_offer_count = count("*").over(customer_window)
    rejection_count = count_if(col("flag_takeup") == 0).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_bin = lag("scores_bin").over(customer_window)
    return panel.join(monthly_bins, CUSTOMER_DATE_KEY, "left").select(
        *PANEL_KEY,
        running_offer_count.alias("offer_sequence_number"),
        rejection_count.alias("rejection_count"),
        safe_divide(rejection_count, running_offer_count).alias("offer_fatigue_index"),
        datediff("business_date", F.min("created_date").over(customer_window)).alias(
            "days_since_first_offer"
        ),
        "scores_bin",
        previous_bin.alias("previous_scores_bin"),
        (col("scores_bin") - previous_bin).alias("score_trend"),
    )
