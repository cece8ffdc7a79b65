"""Select and rank customers for offer outreach, and record exclusion reasons for the rest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, trim, upper

from lendloom.functions.dates import is_month_end, previous_month_end
from lendloom.functions.labels import first_match
from lendloom.operators.cumulative import with_running_totals
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY
from lendloom.plans.scores.attachment import with_propensity

TARGET_DECISION = "target"
MIN_SCORE_BIN = 7
MIN_BALANCE = 100_000


def build_target_list(
    offers: DataFrame,
    scores: DataFrame,
    customers: DataFrame,
    min_score_bin: int = MIN_SCORE_BIN,
    min_balance: int = MIN_BALANCE,
) -> DataFrame:
    """Assign a ``decision`` per date and offered customer, and rank targets by score. Ties share a ``priority``.

    Risk status and balance come from the previous month-end, the latest snapshot available when the list is used.
    """
    score = col("propensity_score")
    score_bin = col("propensity_score_bin")
    status = col("customer_risk_status")
    balance = col("total_balance")
    decision_rules = {
        "high risk": upper(trim(status)) == "HIGH",
        "low balance": balance < min_balance,
        "low propensity": score_bin < min_score_bin,
        TARGET_DECISION: status.isNotNull()
        & balance.isNotNull()
        & score_bin.isNotNull()
        & score.between(0, 1),
    }
    snapshots = customers.filter(is_month_end("business_date")).withColumnRenamed(
        "business_date", "known_on"
    )
    decisions = materialise(
        with_propensity(offers.select(*CUSTOMER_DATE_KEY, "source").distinct(), scores)
        .withColumn("known_on", previous_month_end("business_date"))
        .join(snapshots, ["customer_id", "known_on"], "left")
        .select(
            "business_date", "customer_id", "source", score, score_bin, status, balance
        )
        .withColumn("decision", first_match(decision_rules, "unknown"))
    )

    is_target = col("decision") == TARGET_DECISION
    partition_keys = ["business_date", "source"]
    targets = decisions.filter(is_target)
    score_counts = targets.groupBy(*partition_keys, score).agg(
        count("*").alias("targets")
    )
    higher_score_count = col("targets_total") - col("targets_below") - col("targets")
    priorities = with_running_totals(
        score_counts, partition_keys, "propensity_score", ["targets"]
    ).select(*partition_keys, score, (higher_score_count + 1).alias("priority"))
    ranked = lookup_join(
        targets, priorities, [*partition_keys, "propensity_score"], "inner"
    )
    return ranked.unionByName(decisions.filter(~is_target), allowMissingColumns=True)
