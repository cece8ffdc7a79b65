"""Transaction features per customer and category, over trailing windows of calendar months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    flatten,
    get,
    lit,
    size,
    sort_array,
    when,
)

from lendloom.functions.dates import as_date, month_start
from lendloom.functions.measures import MONEY_TYPE, sum_money, safe_divide
from lendloom.operators.cumulative import with_running_totals
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.trailing import (
    TrailingWindows,
    collect_history,
    estimate_history_partitions,
    array_sum,
)
from lendloom.plans.deposits.ledgers import is_successful
from lendloom.plans.feature_tables import FeatureTable

WINDOW_MONTHS = (1, 3, 6, 12)

SERIES_KEY = ["customer_id", "transaction_category"]
FEATURE_KEY = ["feature_date", *SERIES_KEY, "window_months"]
QUARTILES = {"amount_pct25": 1, "amount_pct75": 3}

# Skew threshold: a series with more transactions has its amounts ranked across range partitions, not in one task.
MAX_SERIES_LENGTH = 50_000


def _counted(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_successful() & col("customer_id").isNotNull())


def _extract_inputs(transactions: DataFrame) -> DataFrame:
    day = as_date("transaction_datetime")
    return _counted(transactions).select(
        month_start(day).alias("month"),
        day.alias("day"),
        *SERIES_KEY,
        "transaction_amount",
    )


def select_window_payments(
    transactions: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Select ``SERIES_KEY``, ``day`` and ``amount`` from successful customer transactions within the windows."""
    timestamp_column = "transaction_datetime"
    transactions_in_range = _counted(transactions).filter(
        windows.cover_time(timestamp_column)
    )
    return transactions_in_range.select(
        *SERIES_KEY,
        as_date(timestamp_column).alias("day"),
        col("transaction_amount").alias("amount"),
    )


def transaction_features(
    transactions: DataFrame,
    months: Sequence[date],
    longest_series: int = MAX_SERIES_LENGTH,
) -> DataFrame:
    """Compute counts, recency, amounts and exact quartiles for each ``FEATURE_KEY`` with a successful transaction.

    A month belongs to up to 22 windows. Slicing them from one history row per series avoids regrouping its amounts
    for each window.
    """
    windows = TrailingWindows(months, WINDOW_MONTHS)
    payments = select_window_payments(transactions, windows)
    hot_keys = broadcast_if_small(
        payments.groupBy(*SERIES_KEY)
        .count()
        .filter(col("count") > longest_series)
        .drop("count")
    )

    non_skewed_payments = lookup_join(
        payments, hot_keys, SERIES_KEY, "left_anti", match_nulls=True
    )
    quartile_ranks = {
        name: ceil(size("amounts") * quartile / 4).cast("int")
        for name, quartile in QUARTILES.items()
    }
    features = (
        _totals(
            non_skewed_payments.repartition(
                estimate_history_partitions(payments), *SERIES_KEY
            ),
            windows,
            listed=col("amount"),
        )
        .withColumns(
            {name: get("amounts", rank - 1) for name, rank in quartile_ranks.items()}
        )
        .drop("amounts")
    )
    if hot_keys.isEmpty():
        return features
    skewed_payments = lookup_join(
        payments, hot_keys, SERIES_KEY, "left_semi", match_nulls=True
    )
    skewed_totals = _totals(skewed_payments, windows, listed=lit(None)).drop("amounts")
    return features.unionByName(
        lookup_join(
            skewed_totals,
            _compute_distributed_quartiles(skewed_payments, windows),
            FEATURE_KEY,
            match_nulls=True,
        )
    )


def _totals(payments: DataFrame, windows: TrailingWindows, listed: Column) -> DataFrame:
    """Compute all features except the quartiles, aggregating by day, then month, then window.

    Non-null values of ``listed`` are collected into the sorted ``amounts`` array.
    """
    metric_columns = [
        "transactions",
        "values",
        "amount_sum",
        "active_days",
        "daily_max",
        "amounts",
    ]
    series = (
        payments.groupBy(*SERIES_KEY, "day")
        .agg(
            count("*").alias("transactions"),
            count("amount").alias("values"),
            F.sum("amount").alias("amount_sum"),
            collect_list(listed).alias("amounts"),
        )
        .groupBy(*SERIES_KEY, month_start("day").alias("month"))
        .agg(
            *[F.sum(name).alias(name) for name in ("transactions", "values")],
            sum_money("amount_sum").alias("amount_sum"),
            count("*").alias("active_days"),
            F.max("transactions").alias("daily_max"),
            F.max("day").alias("latest_day"),
            flatten(collect_list("amounts")).alias("amounts"),
        )
        .groupBy(*SERIES_KEY)
        .agg(collect_history("latest_day", *metric_columns).alias("history"))
    )
    return (
        windows.cut(series)
        .withColumn("amount_sum", array_sum("held.amount_sum", MONEY_TYPE))
        .select(
            *FEATURE_KEY,
            array_sum("held.transactions").alias("transactions"),
            array_sum("held.active_days").alias("active_days"),
            array_max("held.daily_max").alias("daily_max"),
            datediff("feature_date", array_max("held.day")).alias("days_since_latest"),
            "amount_sum",
            safe_divide("amount_sum", array_sum("held.values")).alias("amount_avg"),
            sort_array(flatten("held.amounts")).alias("amounts"),
        )
    )


def _compute_distributed_quartiles(
    payments: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Compute exact quartiles for series of any length, using distributed running counts over distinct amounts."""
    amount_counts = (
        windows.spread(payments.filter(col("amount").isNotNull()), "day")
        .groupBy(*FEATURE_KEY, "amount")
        .agg(count("*").alias("values"))
    )
    scaled_running_count = 4 * (col("values_below") + col("values"))
    quartile_aggs = [
        F.min(
            when(scaled_running_count >= quartile * col("values_total"), col("amount"))
        ).alias(name)
        for name, quartile in QUARTILES.items()
    ]
    return (
        with_running_totals(amount_counts, FEATURE_KEY, "amount", ["values"])
        .groupBy(*FEATURE_KEY)
        .agg(*quartile_aggs)
    )


TABLE = FeatureTable(
    "transaction_features",
    "bank_transactions",
    WINDOW_MONTHS,
    _extract_inputs,
    transaction_features,
)
