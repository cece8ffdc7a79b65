"""Take-up model for carry-over offers, based on the customer's offer history and prior-month behaviour."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit, size, stddev_pop, when

from lendloom.functions.dates import previous_month_end
from lendloom.functions.labels import first_match
from lendloom.operators import evaluation
from lendloom.operators.trailing import TrailingWindows
from lendloom.plans.deposits.balance_features import balance_features
from lendloom.plans.deposits.features import select_window_payments
from lendloom.plans.eligibility.features import build_offer_history
from lendloom.plans.eligibility.panel import PANEL_KEY
from lendloom.plans.journeys.activity import (
    filter_session_events,
    build_session_features,
)
from lendloom.plans.models.feeds import LABEL, UNSTABLE_PSI
from lendloom.plans.models.propensity import log_feature_expressions
from lendloom.plans.models.training import TRAIN, Classifier

SPLIT, CHANCE = "split_tagging", "propensity"
LAST_TRAINING_DAY = date(2025, 5, 31)
LAST_TEST_DAY = date(2025, 6, 30)

HISTORY_FEATURES = ["rejection_count", "days_since_first_offer", "previous_scores_bin"]
COUNTS = ["sessions_1m", "transactions_1m"]
BALANCES = ["balance_latest", "latest_over_avg"]
FEATURES = [*HISTORY_FEATURES, *COUNTS, *BALANCES]
CUSTOMER_MONTH_KEY = ["customer_id", "feature_date"]

# The score bin is already on a log-odds scale, so it needs no log transform.
FEATURE_TERMS = {feature: log_feature_expressions(feature) for feature in FEATURES} | {
    "previous_scores_bin": {
        "bin": "nvl(previous_scores_bin, 0D)",
        "has_bin": "nvl2(previous_scores_bin, 1D, 0D)",
    }
}


def build_monthly_behaviour(
    events: DataFrame,
    transactions: DataFrame,
    balances: DataFrame,
    months: Sequence[date],
) -> list[DataFrame]:
    """Build the model's session, transaction and balance feature tables, each unique on ``CUSTOMER_MONTH_KEY``."""
    one_month_window = TrailingWindows(months, [1])
    sessions = build_session_features(
        filter_session_events(events, one_month_window), one_month_window
    )
    payments = one_month_window.spread(
        select_window_payments(transactions, one_month_window), "day"
    )
    return [
        sessions.select(*CUSTOMER_MONTH_KEY, F.col("sessions").alias("sessions_1m")),
        payments.groupBy(*CUSTOMER_MONTH_KEY).agg(count("*").alias("transactions_1m")),
        balance_features(balances, months, [3])
        .filter("all_types")
        .select(*CUSTOMER_MONTH_KEY, *BALANCES),
    ]


def build_feature_matrix(
    panel: DataFrame,
    scores: DataFrame,
    behaviour_dfs: Sequence[DataFrame],
    train_through: date,
    test_through: date,
) -> DataFrame:
    """Build one row per carry-over offer with its split, label and ``FEATURES`` as of the previous month-end."""
    business_date = F.col("business_date")
    offers = (
        panel.filter(F.col("is_carry_over_offer") == 1)
        .join(build_offer_history(panel, scores), PANEL_KEY)
        .withColumn("feature_date", previous_month_end(business_date))
    )
    for behaviour_df in behaviour_dfs:
        offers = offers.join(behaviour_df, CUSTOMER_MONTH_KEY, "left")
    split = first_match(
        {TRAIN: business_date <= train_through, "test": business_date <= test_through},
        "oot",
    )
    return offers.select(*PANEL_KEY, split.alias(SPLIT), LABEL, *FEATURES).fillna(
        0, COUNTS
    )


def build_decile_report(scored_df: DataFrame) -> DataFrame:
    """Compute take-up rate, lift and capture rate by split and score decile."""
    lift_df = evaluation.compute_decile_lift(scored_df, [SPLIT], CHANCE, LABEL)
    return lift_df.withColumnsRenamed({"positives": "takeups", "rate": "takeup_rate"})


def build_stability_report(scored_df: DataFrame, deciles: DataFrame) -> DataFrame:
    """Compute score PSI against the training deciles for each later month and each whole split (null date)."""
    train_deciles = (
        deciles.filter(F.col(SPLIT) == TRAIN)
        .select("min_score", "scored")
        .orderBy("min_score")
        .collect()
    )
    expected = lit(
        [row.scored / sum(r.scored for r in train_deciles) for row in train_deciles]
    ).cast("array<double>")
    decile_index = sum(
        ((F.col(CHANCE) >= row.min_score).cast("int") for row in train_deciles[1:]),
        lit(0),
    )
    actual = array(
        *[count_if(decile_index == i) / count("*") for i in range(len(train_deciles))]
    )
    psi = when(
        size(expected) > 0,
        evaluation.population_stability_index(actual.cast("array<double>"), expected),
    )
    return (
        scored_df.filter(F.col(SPLIT) != TRAIN)
        .groupingSets([[SPLIT, "business_date"], [SPLIT]], SPLIT, "business_date")
        .agg(count("*").alias("scored"), psi.alias("psi"))
        .withColumn("unstable", F.col("psi") >= UNSTABLE_PSI)
    )


def _fit_pipeline(training: DataFrame) -> PipelineModel:
    terms = {
        name: expr
        for feature_terms in FEATURE_TERMS.values()
        for name, expr in feature_terms.items()
    }
    terms_sql = ", ".join(f"{expr} AS {name}" for name, expr in terms.items())
    # The L2 penalty acts as a fixed-strength prior on the standardised terms, so it only matters with few take-ups.
    reg_param = 10 / training.count()
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(terms), outputCol="features"),
            LogisticRegression(labelCol=LABEL, family="binomial", regParam=reg_param),
        ]
    ).fit(training)


def _compute_feature_importance(
    model: PipelineModel, rows: DataFrame
) -> dict[str, float]:
    """Return the standard deviation of each feature's contribution to the log odds."""
    _, assembler, lr_model = model.stages
    weights = dict(
        zip(assembler.getInputCols(), lr_model.coefficients.toArray().tolist())
    )
    contributions = {
        feature: sum(weights[term] * F.col(term) for term in terms)
        for feature, terms in FEATURE_TERMS.items()
    }
    return (
        model.transform(rows)
        .agg(*[stddev_pop(col).alias(name) for name, col in contributions.items()])
        .first()
        .asDict()
    )


CARRY_OVER_MODEL = Classifier(
    "carry_over", LABEL, CHANCE, _fit_pipeline, _compute_feature_importance
)
