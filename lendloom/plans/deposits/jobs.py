"""Jobs for deposits, transactions and exchange rates."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE, FEATURE_MONTHS, REVIEW_DATE
from lendloom.plans.deposits import (
    balance_features,
    exchange,
    features,
    products,
    transactions,
)
from lendloom.plans.refresh import refresh_recent_days
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def fx_rates_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    days: int = 30,
) -> DataFrame:
    """Refresh the table of daily exchange rates per currency, overwriting the last ``days`` days."""
    compute_rates = partial(
        exchange.daily_rates, Warehouse(spark, data_dir).transactions
    )
    return refresh_recent_days(
        TableStore(spark, output), "fx_rates", "rate_date", compute_rates, as_of, days
    )


def balances_at_latest_rate(
    spark: SparkSession, data_dir: str, *, day: date = REVIEW_DATE
) -> DataFrame:
    """Revalue every account in rupiah at the latest plausible rate seen in transactions."""
    warehouse = Warehouse(spark, data_dir)
    return exchange.revalue_balances(warehouse.balances, warehouse.transactions, day)


def funding_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, customers and balances per deposit product, pivoted by core system."""
    return products.build_product_matrix(Warehouse(spark, data_dir).balances)


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down app customers' deposits by currency, with shares and multi-currency customer counts."""
    return products.compute_currency_shares(Warehouse(spark, data_dir).balances)


def top_multi_product_customers(
    spark: SparkSession, data_dir: str, *, day: date = REVIEW_DATE, places: int = 2
) -> DataFrame:
    """Return the app customers with the most funded accounts for each onboarding date."""
    warehouse = Warehouse(spark, data_dir)
    return products.get_top_product_users(
        warehouse.customers, warehouse.balances, day, places
    )


def deposit_ledger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's accounts and balances between the core and term-deposit ledgers."""
    return products.compare_ledgers(Warehouse(spark, data_dir).balances)


def term_deposit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, pricing, rollover and early-redemption rates for each term-deposit product."""
    return products.summarize_term_deposits(Warehouse(spark, data_dir).balances)


def transaction_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, customers and time-of-week patterns of successful transactions by category and service."""
    return transactions.summarize_transaction_patterns(
        Warehouse(spark, data_dir).transactions
    )


def daily_transaction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transaction counts, amounts and distinct customers for app customers, with a running total."""
    warehouse = Warehouse(spark, data_dir)
    return transactions.build_daily_series(warehouse.transactions, warehouse.customers)


def transaction_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    months: Sequence[date] = FEATURE_MONTHS,
    keep_fresh: bool = False,
) -> DataFrame:
    """Build transaction features per customer and category over the last 1, 3, 6 and 12 months.

    Features are stored in ``transaction_features``, partitioned by month. A rerun overwrites only the requested
    ``months``; with ``keep_fresh``, only the requested months whose windows contain a changed transaction.
    """
    return features.TABLE.refresh(
        TableStore(spark, output), Warehouse(spark, data_dir), months, keep_fresh
    )


def balance_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    months: Sequence[date] = FEATURE_MONTHS,
    keep_fresh: bool = False,
) -> DataFrame:
    """Build balance features per customer and deposit product over the last 3, 6 and 12 month-ends.

    Features are stored in ``balance_features``, partitioned by month. A rerun overwrites only the requested
    ``months``; with ``keep_fresh``, only the requested months whose windows contain a changed balance.
    """
    return balance_features.FEATURE_TABLE.refresh(
        TableStore(spark, output), Warehouse(spark, data_dir), months, keep_fresh
    )
