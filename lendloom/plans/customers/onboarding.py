"""Onboarding metrics: new customer counts and deposits by core system and acquisition partner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, count_if, dayofmonth

from lendloom.functions.dates import is_month_end, same_month
from lendloom.functions.measures import (
    concat_distinct_labels,
    sum_money,
    percent,
    safe_divide,
    share_pct,
    total,
)
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY, is_active
from lendloom.plans.deposits.ledgers import core_accounts


def _filter_new_customers(customers: DataFrame) -> DataFrame:
    """Return each customer's month-end snapshot for their onboarding month."""
    return customers.filter(
        is_month_end("business_date")
        & same_month("customer_start_date", "business_date")
    )


def _aggregate_month_end_accounts(balances: DataFrame) -> DataFrame:
    return (
        core_accounts(balances)
        .filter(is_month_end("full_date"))
        .groupBy(col("full_date").alias("business_date"), "customer_id")
        .agg(count("*").alias("accounts"), F.sum("total_balance").alias("deposits"))
    )


def build_monthly_report(customers: DataFrame, balances: DataFrame) -> DataFrame:
    """Summarise active new customers by month and system: distinct persons, units, partners and balance coverage."""
    business_unit = col("business_unit")
    return (
        _filter_new_customers(customers)
        .filter(is_active())
        .join(_aggregate_month_end_accounts(balances), CUSTOMER_DATE_KEY, "left")
        .groupBy("business_date", "customer_source")
        .agg(
            count("*").alias("customers"),
            count_distinct("id_number").alias("persons"),
            share_pct(count("*"), "business_date").alias("share_pct"),
            count_if(business_unit == "Funding").alias("funding_customers"),
            count_if(business_unit == "Lending").alias("lending_customers"),
            concat_distinct_labels("partner_name", ", ").alias("partner_list"),
            F.min("customer_start_date").alias("earliest_onboarding"),
            F.max("customer_start_date").alias("latest_onboarding"),
            count("accounts").alias("customers_with_balance"),
        )
    )


def count_daily_onboarding(customers: DataFrame) -> DataFrame:
    """Count active new customers by day and system, with a month-to-date running total."""
    month_to_date_window = Window.partitionBy(
        "business_date", "customer_source"
    ).orderBy("customer_start_date")
    return (
        _filter_new_customers(customers)
        .filter(is_active())
        .groupBy("business_date", "customer_source", "customer_start_date")
        .agg(count("*").alias("customers"))
        .withColumn(
            "week_of_month", ceil(dayofmonth("customer_start_date") / 7).cast("int")
        )
        .withColumn("month_to_date", F.sum("customers").over(month_to_date_window))
    )


def compute_balance_coverage(customers: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute the count and share of active customers with core ledger accounts, by month-end and system."""
    return (
        customers.filter(is_month_end("business_date") & is_active())
        .join(_aggregate_month_end_accounts(balances), CUSTOMER_DATE_KEY, "left")
        .groupBy("business_date", "customer_source")
        .agg(
            count("*").alias("customers"),
            count("accounts").alias("customers_with_balance"),
            total("accounts").alias("accounts"),
            sum_money("deposits").alias("total_balance"),
        )
        .withColumn("coverage_pct", percent("customers_with_balance", "customers"))
    )


def summarize_channel_value(customers: DataFrame, balances: DataFrame) -> DataFrame:
    """Summarise new customers with accounts and their first month-end deposits, by month, partner and system."""
    return (
        _filter_new_customers(customers)
        .join(_aggregate_month_end_accounts(balances), CUSTOMER_DATE_KEY)
        .groupBy("business_date", "partner_name", "customer_source")
        .agg(
            count("*").alias("customers_acquired"),
            sum_money("deposits").alias("total_value"),
        )
        .withColumn(
            "avg_customer_value", safe_divide("total_value", "customers_acquired")
        )
        .withColumn(
            "market_share_pct", share_pct("customers_acquired", "business_date")
        )
    )
