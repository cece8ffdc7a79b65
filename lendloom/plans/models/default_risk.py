"""Logistic regression credit score based on the borrower's age, income and debt ratio."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, year

from lendloom.functions.measures import any_row_matches, to_flag
from lendloom.operators.ranking import first_per_key
from lendloom.operators.sampling import is_held_out
from lendloom.plans.credit.portfolio import DEFAULT_THRESHOLD_DAYS
from lendloom.plans.models.logistic import fit_logistic
from lendloom.plans.models.training import TEST_FRACTION, Classifier
from lendloom.plans.scores.risk import filter_early_warning_scores

FEATURES = ["age", "monthly_income", "debt_ratio"]


def build_examples(
    loans: DataFrame,
    customers: DataFrame,
    risk_scores: DataFrame,
    as_of: date,
    seed: int,
) -> DataFrame:
    """Build one example per borrower with complete features, using the earliest financials to avoid target leakage."""
    borrowers = loans.groupBy(col("lfs_customer_id").alias("customer_id")).agg(
        to_flag(any_row_matches(col("days_past_due") > DEFAULT_THRESHOLD_DAYS)).alias(
            "default_flag"
        )
    )
    ages = customers.groupBy("customer_id").agg(
        (as_of.year - year(F.max("date_of_birth"))).alias("age")
    )
    financials = filter_early_warning_scores(risk_scores).select(
        "customer_id", "scored_at", "raw_features.*"
    )
    finite_financials = financials.filter(
        (F.abs("monthly_income") < float("inf")) & (F.abs("debt_ratio") < float("inf"))
    )
    earliest_financials = first_per_key(
        finite_financials,
        ["customer_id"],
        ["scored_at", "monthly_income", "debt_ratio"],
    )
    return (
        borrowers.join(ages.dropna(), "customer_id")
        .join(earliest_financials, "customer_id")
        .select("customer_id", *FEATURES, "default_flag")
        .withColumn("is_test", is_held_out("customer_id", TEST_FRACTION, seed))
    )


def _fit(training: DataFrame) -> PipelineModel:
    """Fit a scorecard in which the intercept and the ``points_<feature>`` columns sum to the log odds."""
    intercept, *weights = fit_logistic(training, FEATURES, "default_flag").tolist()
    points_sql = ", ".join(
        f"{weight}D * {name} AS points_{name}"
        for weight, name in zip(weights, FEATURES)
    )
    log_odds_sql = " + ".join(
        [f"{intercept}D", *[f"points_{name}" for name in FEATURES]]
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {points_sql} FROM __THIS__"),
            SQLTransformer(
                statement=f"SELECT *, 1 / (1 + exp(-({log_odds_sql}))) AS prediction FROM __THIS__"
            ),
        ]
    )


def _feature_importances(model: PipelineModel, rows: DataFrame) -> dict[str, float]:
    """Return the 5th to 95th percentile range of each feature's log-odds contribution, which is robust to outliers."""
    percentiles = model.transform(rows).agg(
        *[percentile_approx(f"points_{name}", [0.05, 0.95]) for name in FEATURES]
    )
    return {
        name: high - low for name, (low, high) in zip(FEATURES, percentiles.first())
    }


CREDIT_SCORE = Classifier(
    "credit_score", "default_flag", "p_default", _fit, _feature_importances
)
