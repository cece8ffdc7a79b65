"""Deposit product summaries, currency breakdowns and ledger reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    nullifzero,
    when,
)

from lendloom.functions.labels import first_match
from lendloom.functions.measures import (
    MONEY_TYPE,
    concat_distinct_labels,
    mean,
    to_millions,
    sum_money,
    percent,
    share_pct,
    total,
)
from lendloom.functions.text import format_rupiah
from lendloom.operators.joins import lookup_join
from lendloom.operators.ranking import top_n_per_key
from lendloom.plans.customers.systems import (
    APP,
    LEGACY,
    SHARIA,
    is_active,
    filter_by_system,
    filter_by_date,
)
from lendloom.plans.deposits.ledgers import (
    CORE,
    TERM_DEPOSITS,
    core_accounts,
    filter_funded_accounts,
)

MAX_ACCOUNT_TYPES_SHOWN = 10

# Minimum number of funded accounts for the medium and high product-user categories.
MEDIUM_USER_MIN_ACCOUNTS = 3
HIGH_USER_MIN_ACCOUNTS = 5


def build_product_matrix(balances: DataFrame) -> DataFrame:
    """Aggregate funded accounts by date and product, pivoted into one set of columns per core system."""
    product_key = ["full_date", "account_category", "account_type"]
    system_columns = []
    for system in (APP, LEGACY, SHARIA):
        in_system = col("customer_source") == system
        prefix = system.lower()
        system_columns += [
            total("accounts", in_system).alias(f"{prefix}_accounts"),
            total("customers", in_system).alias(f"{prefix}_customers"),
            to_millions(total("balance", in_system)).alias(
                f"{prefix}_balance_millions"
            ),
        ]
    return (
        filter_funded_accounts(core_accounts(balances))
        .filter(col("account_category").isNotNull())
        .groupBy(*product_key, "customer_source")
        .agg(
            count("*").alias("accounts"),
            count_distinct("customer_id").alias("customers"),
            F.sum("total_balance").alias("balance"),
        )
        .groupBy(*product_key)
        .agg(
            *system_columns,
            F.sum("accounts").alias("total_accounts"),
            to_millions(F.sum("balance")).alias("total_balance_millions"),
        )
    )


def compute_currency_shares(balances: DataFrame) -> DataFrame:
    """Aggregate app customers' funded accounts by date and currency, with shares and multi-currency customer counts."""
    group_key = ["full_date", "currency_code"]
    accounts = filter_by_system(filter_funded_accounts(core_accounts(balances)), APP)
    account_types = (
        accounts.filter(col("account_type").isNotNull())
        .select(*group_key, "account_type")
        .distinct()
    )
    type_lists = (
        top_n_per_key(
            account_types, group_key, ["account_type"], MAX_ACCOUNT_TYPES_SHOWN
        )
        .groupBy(*group_key)
        .agg(concat_distinct_labels("account_type", "; ").alias("account_types"))
    )
    # Each window partition has one row per currency.
    currency_count = count("currency_code").over(
        Window.partitionBy("full_date", "customer_id")
    )
    totals = (
        accounts.groupBy(*group_key, "customer_id")
        .agg(count("*").alias("accounts"), F.sum("total_balance").alias("balance"))
        .withColumn("currencies", currency_count)
        .groupBy(*group_key)
        .agg(
            F.sum("accounts").alias("accounts"),
            count("customer_id").alias("customers"),
            count(when(col("currencies") > 1, col("customer_id"))).alias(
                "multi_currency_customers"
            ),
            sum_money("balance").alias("total_balance"),
        )
        .withColumn("pct_of_accounts", share_pct("accounts", "full_date"))
        .withColumn("pct_of_balance", share_pct("total_balance", "full_date"))
    )
    totals_with_types = lookup_join(totals, type_lists, group_key, match_nulls=True)
    return totals_with_types.withColumn(
        "formatted_balance", format_rupiah("total_balance")
    )


def get_top_product_users(
    customers: DataFrame, balances: DataFrame, day: date, top_n: int
) -> DataFrame:
    """Return the ``top_n`` active app customers per onboarding date, ranked by funded account count on ``day``."""
    holdings = (
        filter_by_system(filter_funded_accounts(core_accounts(balances)), APP)
        .filter(col("full_date") == day)
        .groupBy("customer_id")
        .agg(
            count("*").alias("product_count"),
            sum_money("total_balance").alias("total_balance"),
        )
        .filter(col("product_count") >= MEDIUM_USER_MIN_ACCOUNTS)
    )
    active_customers = filter_by_system(filter_by_date(customers, day), APP).filter(
        is_active()
    )
    product_users = (
        active_customers.select("customer_id", "customer_start_date")
        .dropna()
        .join(holdings, "customer_id")
    )
    order_by = [desc("product_count"), desc("total_balance"), "customer_id"]
    is_high_user = col("product_count") >= HIGH_USER_MIN_ACCOUNTS
    return top_n_per_key(
        product_users, ["customer_start_date"], order_by, top_n
    ).select(
        "customer_start_date",
        "place",
        *holdings.columns,
        first_match({"HIGH_PRODUCT_USER": is_high_user}, "MEDIUM_PRODUCT_USER").alias(
            "product_user_category"
        ),
    )


def compare_ledgers(balances: DataFrame) -> DataFrame:
    """Reconcile each customer's accounts across both ledgers, using one aggregation instead of a full outer join."""
    is_core = col("source_table") == CORE
    is_term_deposit = col("source_table") == TERM_DEPOSITS
    core_count = count_if(is_core)
    deposit_count = count_if(is_term_deposit)
    core_sum = total("total_balance", is_core)
    deposit_sum = total("total_balance", is_term_deposit)
    core_deposit_sum = total(
        "total_balance", is_core & (col("account_category") == "TERM DEPOSIT")
    )
    presence_conditions = {
        "Only in Core table": deposit_count == 0,
        "Only in TD table": core_count == 0,
    }
    return (
        balances.filter(col("customer_id").isNotNull() & (is_core | is_term_deposit))
        .groupBy("full_date", "customer_id")
        .agg(
            nullifzero(core_count).alias("core_accounts"),
            when(core_count > 0, core_sum).cast(MONEY_TYPE).alias("core_balance"),
            nullifzero(deposit_count).alias("td_accounts"),
            when(deposit_count > 0, deposit_sum).cast(MONEY_TYPE).alias("td_balance"),
            (core_sum - deposit_sum).cast(MONEY_TYPE).alias("balance_difference"),
            (core_count - deposit_count).alias("account_difference"),
            (core_deposit_sum - deposit_sum).cast(MONEY_TYPE).alias("term_deposit_gap"),
            first_match(presence_conditions, "In both tables").alias("table_presence"),
        )
    )


def summarize_term_deposits(balances: DataFrame) -> DataFrame:
    """Summarize funded term deposits by date and product: size, average terms, rollover and early-redemption rates."""
    account_count = count("*")
    return (
        filter_funded_accounts(balances.filter(col("source_table") == TERM_DEPOSITS))
        .select("*", "deposit.*")
        .groupBy("full_date", "account_type", "business_stream", "customer_source")
        .agg(
            account_count.alias("total_accounts"),
            sum_money("total_balance").alias("total_balance"),
            mean("interest_rate").alias("avg_interest_rate"),
            avg("tenor").alias("avg_tenor_months"),
            percent(count_if(col("automatic_rollover") == "ARO"), account_count).alias(
                "rollover_rate_pct"
            ),
            percent(count_if("is_early_redemption"), account_count).alias(
                "early_redemption_rate_pct"
            ),
        )
    )
