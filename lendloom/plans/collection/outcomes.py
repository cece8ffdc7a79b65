"""Payment outcome versus collection effort, broken down by management reporting dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, when

from lendloom.functions.labels import band, first_match
from lendloom.functions.measures import mean, percent, rounded_percent, rounded_ratio
from lendloom.operators.reshape import explode_records, explode_breakdowns

OUTCOMES = ["Paid", "Delinquent", "Unknown"]


def _total_calls() -> Column:
    return col("pred_total_calls") + col("manual_total_calls")


def _label_positive_counts(**counts: Column) -> Column:
    """Label which of two named counts is positive: its name, 'both' or 'none'."""
    is_positive = {name: count > 0 for name, count in counts.items()}
    first, second = is_positive.values()
    return first_match({"both": first & second, **is_positive}, "none")


def _with_bands(features: DataFrame) -> DataFrame:
    sent = col("total_notif_sent")
    read = col("total_notif_read")
    rpc_calls = col("rpc_total_calls")
    was_called = {
        timing: col(f"first_call_{timing}_due").isNotNull()
        for timing in ("before", "after")
    }
    dimensions = {
        "calls": band(
            _total_calls(), {"0": 0, "1-10": 10, "11-50": 50, "51-100": 100}, "101+"
        ),
        "sent": band(sent, {"0": 0, "1-2": 2, "3-5": 5}, "6+"),
        "rpc": band(rpc_calls, {"0": 0, "1-5": 5, "6-15": 15}, "16+"),
        "channel": _label_positive_counts(calls=_total_calls(), notifications=sent),
        "dialer": _label_positive_counts(
            predictive=col("pred_total_calls"), manual=col("manual_total_calls")
        ),
        "engaged": first_match({"yes": (rpc_calls > 0) | (read > 0)}, "no"),
        "reading": first_match(
            {"unsent": sent == 0, "unread": read == 0, "fully": read == sent}, "partly"
        ),
        "timing": first_match(
            {"early": was_called["before"], "late": was_called["after"]}, "none"
        ),
    }
    return explode_breakdowns(features, dimensions, "band")


def summarize_outcomes_by_dimension(features: DataFrame) -> DataFrame:
    """Aggregate loan counts and average collection effort by dimension, band, outcome and cohort.

    Each loan falls into exactly one band of every dimension.
    """
    return (
        _with_bands(features)
        .groupBy("cut", "band", "payment_outcome", "flag_bad_customer", "cohort_month")
        .agg(
            F.count("*").alias("loans"),
            count_distinct("customer_id").alias("customers"),
            avg(_total_calls()).alias("avg_calls"),
            avg("total_notif_sent").alias("avg_sent"),
            mean("plafond").alias("avg_plafond"),
            percent(F.sum("total_notif_read"), F.sum("total_notif_sent")).alias(
                "read_rate_pct"
            ),
            percent(F.sum("rpc_total_calls"), F.sum(_total_calls())).alias(
                "rpc_rate_pct"
            ),
        )
    )


def build_outcome_matrix(features: DataFrame) -> DataFrame:
    """Count distinct customers per dimension and band, pivoted to one column per outcome.

    Distinct counts are not additive, so they are recomputed rather than summed from the dimension summary.
    """
    customers = (
        _with_bands(features)
        .select("cut", "band", "payment_outcome", "customer_id")
        .distinct()
    )
    matrix = (
        customers.groupBy("cut", "band")
        .pivot("payment_outcome", OUTCOMES)
        .agg(F.count("customer_id"))
    )
    return matrix.fillna(0)


def compute_headline_metrics(features: DataFrame) -> DataFrame:
    """Return population-level metrics as ``metric`` and ``value`` rows, computed in a single aggregation."""
    is_bad = col("flag_bad_customer") == 1
    customer_id = col("customer_id")
    metrics = {
        "loans": F.count("*"),
        "customers": count_distinct(customer_id),
        "good_customers": count_distinct(when(~is_bad, customer_id)),
        "bad_customers": count_distinct(when(is_bad, customer_id)),
        "loans_without_outcome": count_if(col("acct_3dpd_max").isNull()),
        "avg_plafond": mean("plafond"),
        "avg_calls": avg(_total_calls()),
        "avg_notifications": avg("total_notif_sent"),
    }
    summary = features.agg(
        *[value.cast("double").alias(name) for name, value in metrics.items()]
    )
    return summary.select(
        explode_records(
            {"position": i, "metric": name, "value": col(name)}
            for i, name in enumerate(metrics, 1)
        )
    )


def summarize_recovery_by_intensity(features: DataFrame) -> DataFrame:
    """Summarize how many loans overdue in their first month were paid by its end, by cohort and call intensity."""
    outcome = col("payment_outcome")
    outcome_conditions = {
        "recovered": outcome == "Paid",
        "delinquent": outcome == "Delinquent",
    }
    effort_metrics = {"calls": _total_calls(), "rpc": col("rpc_total_calls")}
    customer_count = count_distinct("customer_id")
    return (
        features.filter(col("flag_bad_customer") == 1)
        .groupBy(
            "cohort_month",
            band(_total_calls(), {"0": 0, "1-10": 10, "11-50": 50}, "51+").alias(
                "intensity"
            ),
        )
        .agg(
            customer_count.alias("bad_customers"),
            count_if(outcome_conditions["recovered"]).alias("recovered"),
            count_if(outcome_conditions["delinquent"]).alias("still_delinquent"),
            percent(count_if(outcome_conditions["recovered"]), customer_count).alias(
                "recovery_rate_pct"
            ),
            *[
                avg(when(condition, count)).alias(f"avg_{metric}_{group}")
                for metric, count in effort_metrics.items()
                for group, condition in outcome_conditions.items()
            ],
        )
    )


def summarize_recovery_by_cohort(bad_loans: DataFrame) -> DataFrame:
    """Summarize overdue loans by cohort: customer count, recovery rate, and loan count and mean size per outcome."""
    is_paid = col("payment_outcome") == "Paid"
    is_delinquent = col("payment_outcome") == "Delinquent"

    def avg_loan_size(condition: Column) -> Column:
        loan_size = when(condition, col("plafond"))
        return rounded_ratio(F.sum(loan_size), F.count(loan_size), decimals=0).cast(
            "double"
        )

    return bad_loans.groupBy("cohort_month").agg(
        count_distinct("customer_id").alias("bad_customers"),
        count_if(is_paid).alias("recovered"),
        count_if(is_delinquent).alias("still_delinquent"),
        rounded_percent(count_if(is_paid), count_distinct("customer_id")).alias(
            "recovery_rate_pct"
        ),
        avg_loan_size(is_paid).alias("avg_plafond_recovered"),
        avg_loan_size(is_delinquent).alias("avg_plafond_delinquent"),
    )
