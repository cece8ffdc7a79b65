"""Customer profiles: holdings and activity summaries, segmentation, and derived profile columns."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    regexp_replace,
    translate,
    when,
    year,
)

from lendloom.functions.dates import calendar_month_diff, calendar_year_diff
from lendloom.functions.labels import band, map_to_category, first_match
from lendloom.functions.measures import MONEY_TYPE, mean, to_money, sum_money
from lendloom.functions.text import is_mobile_number, normalise_name
from lendloom.operators.ranking import first_per_key
from lendloom.operators.reshape import explode_breakdowns
from lendloom.plans.customers.systems import is_active, filter_by_date
from lendloom.plans.deposits.ledgers import CORE, TERM_DEPOSITS

PROFILE_FIELDS = [
    "customer_id",
    "id_number",
    "full_name",
    "date_of_birth",
    "gender",
    "occupation",
    "province",
    "phone_number",
    "partner_name",
    "customer_risk_status",
    "total_balance",
    "balance_tier_description",
]

# Watch lists in order of precedence, mapped to their flag columns.
WATCH_LISTS = {
    "PEP": "is_on_pep",
    "Terrorist List": "is_on_tbl",
    "Bank Blacklist": "is_on_bbl",
}

# The last birth year of each generation; anyone younger is Generation Alpha.
GENERATIONS = {
    "Silent Generation": 1945,
    "Baby Boomer": 1964,
    "Generation X": 1980,
    "Millennial": 1996,
    "Generation Z": 2012,
}

# Phone prefixes by operator: the four used in the warehouse data, then Indonesia's mobile networks.
MOBILE_OPERATORS = {
    "Network A": ("0800",),
    "Network B": ("0801",),
    "Network C": ("0802",),
    "Network D": ("0803",),
    "Telkomsel": (
        "0811",
        "0812",
        "0813",
        "0821",
        "0822",
        "0823",
        "0851",
        "0852",
        "0853",
    ),
    "Indosat": ("0814", "0815", "0816", "0855", "0856", "0857", "0858"),
    "XL": ("0817", "0818", "0819", "0859", "0877", "0878"),
    "Axis": ("0831", "0832", "0833", "0838"),
    "Smartfren": (
        "0881",
        "0882",
        "0883",
        "0884",
        "0885",
        "0886",
        "0887",
        "0888",
        "0889",
    ),
    "Tri": ("0895", "0896", "0897", "0898", "0899"),
}

# Provinces that make up the capital and its wider metropolitan area.
REGIONS = {
    "metro_core": ("Province Mekvorvor",),
    "metro_region": (
        "Province Mekvorvor",
        "Province Kankanvor",
        "Province Ñuthivor",
        "Province Ovamekvor",
        "Province Ébiuvovor",
    ),
}


def build_customer_overview(
    customers: DataFrame, balances: DataFrame, transactions: DataFrame, day: date
) -> DataFrame:
    """Summarize accounts, term deposits and transactions per customer, aggregating each source before the join."""
    is_core = col("source_table") == CORE
    is_term_deposit = col("source_table") == TERM_DEPOSITS
    holdings = (
        balances.filter(col("full_date") == day)
        .groupBy("customer_id")
        .agg(
            count_if(is_core).alias("total_accounts"),
            count_if(is_core & (col("currency_code") == "USD")).alias("usd_accounts"),
            sum_money("total_balance", is_core).alias("total_balance_idr"),
            count_if(is_term_deposit).alias("td_count"),
            sum_money("total_balance", is_term_deposit).alias("td_balance"),
            mean(when(is_term_deposit, col("deposit.interest_rate"))).alias(
                "avg_td_rate"
            ),
        )
    )
    direction = col("debit_credit_flag")
    activity = transactions.groupBy("customer_id").agg(
        count("*").alias("transaction_count"),
        sum_money("transaction_amount", direction == "DEBIT").alias("total_debits"),
        sum_money("transaction_amount", direction == "CREDIT").alias("total_credits"),
    )
    amount_columns = [
        "total_balance_idr",
        "td_balance",
        "total_debits",
        "total_credits",
    ]
    return (
        filter_by_date(customers, day)
        .select("customer_id", "customer_source", "customer_status")
        .join(holdings, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .fillna(0, ["total_accounts", "usd_accounts", "td_count", "transaction_count"])
        .withColumns({name: to_money(name) for name in amount_columns})
    )


def compute_balance_changes(customers: DataFrame) -> DataFrame:
    """Compute the balance change since each customer's previous snapshot, regardless of the gap between them."""
    # Each window partition has one row per snapshot date.
    customer_window = Window.partitionBy("customer_id").orderBy("business_date")
    previous_balance = lag("total_balance").over(customer_window)
    return customers.select(
        "business_date",
        "customer_id",
        "total_balance",
        datediff("business_date", "customer_start_date").alias("days_since_onboarding"),
        lag("business_date").over(customer_window).alias("previous_date"),
        previous_balance.alias("previous_balance"),
        (col("total_balance") - previous_balance)
        .cast(MONEY_TYPE)
        .alias("balance_change"),
    )


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Count active customers by date, segment, risk status and balance tier, once in each breakdown."""
    breakdowns = {
        "source": col("customer_source"),
        "province": coalesce("province", lit("Missing Province")),
        "compliance": first_match(
            {name: col(column) for name, column in WATCH_LISTS.items()}, "Clean"
        ),
    }
    return (
        explode_breakdowns(customers.filter(is_active()), breakdowns, "segment")
        .groupBy(
            "business_date",
            "cut",
            "segment",
            "customer_risk_status",
            "balance_tier_description",
        )
        .agg(count("*").alias("customers"))
    )


def derive_profile_columns(
    customers: DataFrame,
    as_of: date,
    regions: Mapping[str, Sequence[str]] = REGIONS,
    operators: Mapping[str, Sequence[str]] = MOBILE_OPERATORS,
) -> DataFrame:
    """Derive generation, months on book, region flags and mobile operator from each customer's latest record.

    Province matching ignores case and padding. Phone numbers may include separators or the country code.
    """
    snapshots = customers.filter(col("business_date") <= as_of)
    province = normalise_name("province")
    region_flags = {
        f"is_{region}": when(
            province.isNotNull(),
            province.isin([name.strip().upper() for name in names]),
        )
        for region, names in regions.items()
    }
    phone_number = regexp_replace(
        translate("phone_number", " -.()", ""), r"^\+?620?", "0"
    )
    prefix = when(is_mobile_number(phone_number), phone_number.substr(1, 4))
    operator = when(prefix.isNull(), "Unknown").otherwise(
        map_to_category(prefix, operators, "Other")
    )
    return first_per_key(snapshots, ["customer_id"], [desc("business_date")]).select(
        "customer_id",
        "customer_source",
        "business_date",
        calendar_year_diff("date_of_birth", lit(as_of)).alias("age"),
        band(year("date_of_birth"), GENERATIONS, "Generation Alpha", "Unknown").alias(
            "age_generation"
        ),
        calendar_month_diff("customer_start_date", lit(as_of)).alias("months_on_book"),
        "province",
        *[flag.alias(name) for name, flag in region_flags.items()],
        prefix.alias("phone_prefix"),
        operator.alias("mobile_operator"),
    )
