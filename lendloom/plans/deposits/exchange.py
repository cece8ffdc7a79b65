"""Exchange rates, derived from transactions because the warehouse has no rate table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from lendloom.functions.dates import as_date, start_of_day
from lendloom.functions.measures import mean
from lendloom.operators.joins import broadcast_if_small
from lendloom.operators.ranking import first_per_key
from lendloom.plans.deposits.ledgers import core_accounts

HOME_CURRENCY = "IDR"

# Rupiah per unit of foreign currency; rates outside these bounds are data entry errors.
LOWEST_RATE, HIGHEST_RATE = 1_000, 20_000


def _filter_foreign_payments(transactions: DataFrame, since: date | None) -> DataFrame:
    fx_payments = transactions.filter(col("foreign_currency").isNotNull())
    return (
        fx_payments.filter(col("transaction_datetime") >= start_of_day(since))
        if since
        else fx_payments
    )


def daily_rates(transactions: DataFrame, since: date | None = None) -> DataFrame:
    """Compute the unweighted mean, min and max rate per currency and day, excluding out-of-range rates."""
    return (
        _filter_foreign_payments(transactions, since)
        .filter(col("exchange_rate").between(LOWEST_RATE, HIGHEST_RATE))
        .groupBy(
            col("foreign_currency").alias("currency"),
            as_date("transaction_datetime").alias("rate_date"),
        )
        .agg(
            count("*").alias("transaction_count"),
            mean("exchange_rate").alias("avg_rate"),
            F.min("exchange_rate").alias("min_rate"),
            F.max("exchange_rate").alias("max_rate"),
        )
    )


def revalue_balances(
    balances: DataFrame, transactions: DataFrame, day: date
) -> DataFrame:
    """Convert account balances on ``day`` to rupiah at each currency's latest rate since the start of that month."""
    fx_payments = _filter_foreign_payments(transactions, day.replace(day=1)).filter(
        col("exchange_rate") > LOWEST_RATE
    )
    newest_first = [desc("transaction_datetime"), desc("transaction_id")]
    latest_rates = first_per_key(
        fx_payments, ["foreign_currency"], newest_first
    ).select(
        col("foreign_currency").alias("currency_code"),
        col("exchange_rate").alias("rate"),
    )
    is_home_currency = col("currency_code") == HOME_CURRENCY
    balance_idr = when(is_home_currency, col("total_balance")).otherwise(
        col("foreign_balance") * col("rate")
    )
    return (
        core_accounts(balances)
        .filter(col("full_date") == day)
        .join(broadcast_if_small(latest_rates), "currency_code", "left")
        .select(
            "account_number",
            "customer_id",
            "currency_code",
            when(is_home_currency, 1).otherwise(col("rate")).alias("exchange_rate"),
            balance_idr.cast("decimal(38,6)").alias("balance_idr"),
        )
    )
