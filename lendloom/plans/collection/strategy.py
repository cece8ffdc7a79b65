"""Call activity before and after the due and closing dates, collector performance and cost-benefit analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from lendloom.functions.labels import band, map_to_category, first_match
from lendloom.functions.measures import mean, safe_divide, rounded_percent
from lendloom.operators.checks import require_all_rows
from lendloom.operators.ranking import get_latest_snapshot
from lendloom.plans.collection.mart import LOAN_KEY, call_days, with_due_date
from lendloom.plans.contacts import statuses

BEFORE_DUE, AFTER_DUE = "before_due", "after_due"
CALL_RESULT_STATUSES = {
    "no_answer": statuses.UNANSWERED,
    "pickups": (statuses.PICKUP,),
    "messenger": statuses.MESSAGES,
}

MIN_COLLECTOR_CALLS = 100

# Planning assumptions: cost per call in rupiah, and the fraction of an overdue loan that is recovered.
COST_PER_CALL = 5_000
RECOVERY_RATE = 0.3


def build_due_date_counters(population: DataFrame, calls: DataFrame) -> DataFrame:
    """Count calls by result, in two rows per loan: before the due date, and on or after it.

    Fails if the per-result counts do not sum to ``total_calls``.
    """
    result_cols = [*CALL_RESULT_STATUSES, "other_calls"]
    days_from_due = datediff("call_day", "due_date")
    result = map_to_category("status", CALL_RESULT_STATUSES, "other_calls")
    call_counts = (
        with_due_date(
            call_days(
                calls, "collector", **{name: result == name for name in result_cols}
            ),
            population,
        )
        .groupBy(
            LOAN_KEY,
            when(days_from_due < 0, BEFORE_DUE)
            .otherwise(AFTER_DUE)
            .alias("call_timing"),
        )
        .agg(
            F.sum("calls").alias("total_calls"),
            *[F.sum(name).alias(name) for name in result_cols],
            count_distinct("collector").alias("collectors"),
            F.max(days_from_due).alias("last_call_offset"),
        )
    )
    counters = (
        population.select(
            LOAN_KEY, explode(lit([BEFORE_DUE, AFTER_DUE])).alias("call_timing")
        )
        .join(call_counts, [LOAN_KEY, "call_timing"], "left")
        .fillna(0, ["total_calls", *result_cols, "collectors"])
    )
    totals_match = sum(map(col, result_cols)) == col("total_calls")
    return require_all_rows(
        counters, totals_match, "Calls by result do not add up to total_calls"
    )


def count_calls_after_due(population: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per loan with its call counts by result on or after the due date."""
    return build_due_date_counters(population, calls).filter(
        col("call_timing") == AFTER_DUE
    )


def summarize_collector_performance(
    population: DataFrame, calls: DataFrame, min_calls: int = MIN_COLLECTOR_CALLS
) -> DataFrame:
    """Count calls, loans and pickups per collector on or after the due date.

    Collectors with fewer than ``min_calls`` calls are excluded because their pickup rate is unreliable.
    """
    return (
        with_due_date(
            call_days(calls, "collector", pickups=col("status") == statuses.PICKUP),
            population,
        )
        .filter(col("collector").isNotNull() & (col("call_day") >= col("due_date")))
        .groupBy("collector")
        .agg(
            F.sum("calls").alias("total_calls"),
            count_distinct(LOAN_KEY).alias("loans_handled"),
            F.sum("pickups").alias("total_pickups"),
        )
        .filter(col("total_calls") >= min_calls)
        .withColumn("pickup_rate_pct", rounded_percent("total_pickups", "total_calls"))
    )


def compute_cost_benefit(
    population: DataFrame,
    after_due_counts: DataFrame,
    cost_per_call: float = COST_PER_CALL,
    recovery_rate: float = RECOVERY_RATE,
) -> DataFrame:
    """Compare collection cost with expected recovery per loan, by loan size and contact strategy."""
    size_band = band(
        "plafond", {"Small": 500_000, "Medium": 1_000_000}, "Large", missing="Large"
    )
    strategy = first_match({"Messenger Used": col("messenger") > 0}, "Phone Only")
    return (
        population.join(after_due_counts.filter(col("total_calls") > 0), LOAN_KEY)
        .groupBy(size_band.alias("loan_size"), strategy.alias("contact_strategy"))
        .agg(
            count("*").alias("loans"),
            avg("total_calls").alias("avg_calls"),
            avg("pickups").alias("avg_pickups"),
            mean("plafond").alias("avg_plafond"),
        )
        .withColumn("collection_cost", cost_per_call * col("avg_calls"))
        .withColumn(
            "net_value", recovery_rate * col("avg_plafond") - col("collection_cost")
        )
    )


def build_follow_up_profile(
    scored_loans: DataFrame, after_due_counts: DataFrame
) -> DataFrame:
    """Summarize loan size and risk by partner and by whether the loan was called on or after its due date."""
    risk_groups = {"high_risk": "H", "medium_risk": "M", "low_risk": "L"}
    return (
        scored_loans.join(after_due_counts, LOAN_KEY)
        .groupBy((col("total_calls") > 0).alias("followed_up"), "partner_name")
        .agg(
            count("*").alias("loans"),
            mean("plafond").alias("avg_plafond"),
            avg("ews_score").alias("avg_ews_score"),
            *[
                count_if(col("risk_group") == group).alias(name)
                for name, group in risk_groups.items()
            ],
            avg(safe_divide("pickups", "total_calls")).alias("avg_pickup_rate"),
        )
    )


def summarize_call_persistence(after_due_counts: DataFrame) -> DataFrame:
    """Count loans and calls by the number of days from the due date to the last call."""
    return (
        after_due_counts.filter(col("total_calls") > 0)
        .groupBy("last_call_offset")
        .agg(
            count("*").alias("loans"),
            F.sum("total_calls").alias("calls"),
            avg("total_calls").alias("avg_calls"),
        )
    )


def count_call_days_around_closing(loans: DataFrame, calls: DataFrame) -> DataFrame:
    """For each closed loan in the latest snapshot, count days with calls before and on or after its closing date."""
    call_day = col("call_day")
    closed_date = col("closed_date")
    closed_loans = get_latest_snapshot(loans).filter(
        (col("status") == "CLOSED") & closed_date.isNotNull()
    )
    return (
        closed_loans.join(call_days(calls), LOAN_KEY, "left")
        .groupBy(LOAN_KEY, "closed_date", "close_reason")
        .agg(
            count(call_day).alias("call_days"),
            count_if(call_day < closed_date).alias("days_before_close"),
            count_if(call_day >= closed_date).alias("days_after_close"),
        )
    )
