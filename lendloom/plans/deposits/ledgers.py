"""The two balance ledgers. Term deposits appear in both, so reports must filter to one to avoid double counting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

CORE = "CORE"
TERM_DEPOSITS = "TD"


def core_accounts(balances: DataFrame) -> DataFrame:
    return balances.filter(col("source_table") == CORE)


def filter_funded_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(col("total_balance") > 0)


def is_successful() -> Column:
    return col("transaction_status") == "SUCCEED"
