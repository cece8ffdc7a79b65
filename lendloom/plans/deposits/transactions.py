"""Transaction volumes by category and by day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, hour

from lendloom.functions.dates import as_date, is_weekend
from lendloom.functions.measures import mean, sum_money, safe_divide
from lendloom.plans.customers.systems import APP, filter_by_system
from lendloom.plans.deposits.ledgers import is_successful

BUSINESS_HOURS = (9, 17)
SIGNIFICANT_COUNT_THRESHOLD = 1_000


def summarize_transaction_patterns(transactions: DataFrame) -> DataFrame:
    """Aggregate successful transactions by category and service, including business-hours and weekend counts."""
    transaction_count = count("*")
    customer_count = count_distinct("customer_id")
    return (
        transactions.filter(is_successful())
        .groupBy("transaction_category", "payment_service_type")
        .agg(
            transaction_count.alias("transaction_count"),
            customer_count.alias("unique_customers"),
            sum_money("transaction_amount").alias("total_volume"),
            mean("transaction_amount").alias("avg_amount"),
            safe_divide(transaction_count, customer_count).alias(
                "transactions_per_customer"
            ),
            count_if(hour("transaction_datetime").between(*BUSINESS_HOURS)).alias(
                "business_hours_count"
            ),
            count_if(is_weekend("transaction_datetime")).alias("weekend_count"),
            (transaction_count > SIGNIFICANT_COUNT_THRESHOLD).alias("significant"),
        )
    )


def build_daily_series(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate app customers' transactions by day. The unpartitioned running-total window has only one row per day."""
    return (
        transactions.groupBy(
            "customer_id", as_date("transaction_datetime").alias("transaction_date")
        )
        .agg(
            count("*").alias("transactions"),
            F.sum("transaction_amount").alias("amount"),
        )
        .join(
            filter_by_system(customers, APP).select("customer_id").distinct(),
            "customer_id",
        )
        .groupBy("transaction_date")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            count("*").alias("unique_customers"),
            sum_money("amount").alias("total_amount"),
        )
        .withColumn(
            "running_total",
            F.sum("total_amount").over(Window.orderBy("transaction_date")),
        )
    )
