"""The bank's core systems. A person has a different customer ID in each, linked by their national ID."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

APP = "LFS"
LENDING_SYSTEM = "LP"
LEGACY = "LEGACY"
SHARIA = "SHARIA"

# Primary key of a customer record. The ID comes first because Spark sorts fastest on a selective leading column.
CUSTOMER_DATE_KEY = ["customer_id", "business_date"]

# Placeholder for an unknown national ID, so unrelated people share this value.
PLACEHOLDER_ID = "0000000000000000"


def filter_by_system(df: DataFrame, system: str) -> DataFrame:
    return df.filter(col("customer_source") == system)


def filter_by_date(customers: DataFrame, day: date) -> DataFrame:
    return customers.filter(col("business_date") == day)


def is_active() -> Column:
    return col("customer_status") == "ACTIVE"
