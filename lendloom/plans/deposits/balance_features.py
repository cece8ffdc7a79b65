"""Customer balance features: level, volatility and trend over trailing windows of month-end balances."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    element_at,
    explode,
    first,
    lag,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from lendloom.functions.dates import is_month_end, month_start, previous_month_end
from lendloom.functions.measures import MONEY_TYPE, safe_divide
from lendloom.operators.trailing import (
    TrailingWindows,
    collect_history,
    estimate_history_partitions,
    in_window,
    array_sum,
)
from lendloom.plans.deposits.ledgers import core_accounts
from lendloom.plans.feature_tables import FeatureTable

WINDOW_MONTHS = (3, 6, 12)
SERIES_KEY = ["customer_id", "all_types", "account_type"]


def _counted(balances: DataFrame) -> DataFrame:
    return (
        core_accounts(balances)
        .filter(is_month_end("full_date"))
        .dropna(subset=["customer_id", "total_balance"])
    )


def _extract_inputs(balances: DataFrame) -> DataFrame:
    month = month_start("full_date").alias("month")
    return _counted(balances).select(
        month, "customer_id", "account_type", "total_balance"
    )


def _aggregate_month_end_balances(
    balances: DataFrame, windows: TrailingWindows
) -> DataFrame:
    """Sum each customer's month-end ``balance`` per account type, with an ``all_types`` rollup."""
    balances_in_range = _counted(balances).filter(windows.cover_day("full_date"))
    return (
        balances_in_range.groupBy("customer_id", "account_type", "full_date")
        .agg(F.sum("total_balance").alias("balance"))
        # Pre-aggregation leaves one row per customer, type and month. Partitioning by customer avoids later shuffles.
        .repartition(estimate_history_partitions(balances_in_range), "customer_id")
        .withColumn("all_types", explode(lit([False, True])))
        .withColumn("account_type", when(~col("all_types"), col("account_type")))
        .groupBy(*SERIES_KEY, "full_date")
        .agg(F.sum("balance").cast(MONEY_TYPE).alias("balance"))
    )


def balance_features(
    balances: DataFrame, months: Sequence[date], lengths: Sequence[int] = WINDOW_MONTHS
) -> DataFrame:
    """Compute balance features per series and non-empty window. Missing month-ends are skipped, not zero-filled.

    A rise or fall of at least 25% therefore counts only between consecutive month-ends that are both in the window.
    """
    windows = TrailingWindows(months, lengths)
    balance = col("balance")
    balance_date = col("full_date")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(balance_date)
    is_consecutive = lag(balance_date).over(series_window) == col("day_before")
    previous_balance = when(col("before") > 0, col("before"))
    history = collect_history(
        balance_date,
        balance,
        balance.cast("double").alias("level"),
        when(4 * balance >= 5 * previous_balance, col("day_before")).alias(
            "rose_since"
        ),
        when(4 * balance <= 3 * previous_balance, col("day_before")).alias(
            "fell_since"
        ),
    )
    all_types_history = first(when(col("all_types"), col("history")), ignorenulls=True)
    series = (
        _aggregate_month_end_balances(balances, windows)
        .withColumn("day_before", previous_month_end(balance_date))
        .withColumn("before", when(is_consecutive, lag(balance).over(series_window)))
        .groupBy(*SERIES_KEY)
        .agg(history.alias("history"))
        .withColumn(
            "overall", all_types_history.over(Window.partitionBy("customer_id"))
        )
    )
    first_entry = element_at("held", 1)
    last_entry = element_at("held", -1)
    return (
        windows.cut(series)
        .withColumn("balances", col("held.balance"))
        .withColumn(
            "overall", F.filter("overall", lambda entry: in_window(entry["day"]))
        )
        .withColumn(
            "balance_latest",
            when(last_entry["day"] == col("feature_date"), last_entry["balance"]),
        )
        .withColumn(
            "balance_avg", safe_divide(array_sum("balances", MONEY_TYPE), size("held"))
        )
        .select(
            "feature_date",
            *SERIES_KEY,
            "window_months",
            size("held").cast("bigint").alias("months"),
            "balance_latest",
            array_min("balances").alias("balance_min"),
            array_max("balances").alias("balance_max"),
            "balance_avg",
            _sample_stdev("held.level").alias("balance_stdev"),
            safe_divide("balance_latest", "balance_avg").alias("latest_over_avg"),
            (last_entry["balance"] - first_entry["balance"])
            .cast(MONEY_TYPE)
            .alias("balance_diff"),
            size(F.filter("held.rose_since", in_window))
            .cast("bigint")
            .alias("rises_25pct"),
            size(F.filter("held.fell_since", in_window))
            .cast("bigint")
            .alias("falls_25pct"),
            safe_divide(
                "balance_avg",
                safe_divide(array_sum("overall.balance", MONEY_TYPE), size("overall")),
            ).alias("share_of_all"),
        )
    )


def _sample_stdev(array_column: str) -> Column:
    """Return the sample standard deviation of an array of doubles, or null for a single value.

    Uses Welford's algorithm, which gives exactly 0 when all values are equal.
    """

    def make_state(count: Column, mean: Column, sum_squares: Column) -> Column:
        return struct(
            count.alias("count"), mean.alias("mean"), sum_squares.alias("squares")
        )

    def update_state(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        delta = value - acc["mean"]
        mean_delta = delta / count
        return make_state(
            count,
            acc["mean"] + mean_delta,
            acc["squares"] + delta * (delta - mean_delta),
        )

    initial_state = make_state(lit(0.0), lit(0.0), lit(0.0))
    return aggregate(
        array_column,
        initial_state,
        update_state,
        lambda acc: sqrt(safe_divide(acc["squares"], acc["count"] - 1)),
    )


FEATURE_TABLE = FeatureTable(
    "balance_features",
    "account_balances",
    WINDOW_MONTHS,
    _extract_inputs,
    balance_features,
)
