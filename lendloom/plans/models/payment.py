"""Decision tree that models first-month payment from collection effort, contact timing and risk scores."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendloom.functions.measures import to_flag
from lendloom.operators.sampling import is_held_out
from lendloom.plans.collection.mart import LOAN_KEY, SEGMENT_TOTALS
from lendloom.plans.models.training import TEST_FRACTION, Classifier

FEATURES = [
    *SEGMENT_TOTALS,
    "total_notif_sent",
    "total_notif_read",
    "reminder_sent",
    "reminder_read",
    "dpd_sent",
    "dpd_read",
    "diff_first_call_and_before_due",
    "diff_first_call_and_after_due",
    "ews_score",
    "device_score",
]

MAX_DEPTH = 5
MIN_LEAF_LOANS = 50

# Imputed for nulls. It exceeds every real value, so a tree split can isolate the missing values.
MISSING_SENTINEL = 1e12


def examples(features_df: DataFrame, seed: int) -> DataFrame:
    """Build labelled examples from the loans with a known first-month outcome."""
    delinquency = col("acct_3dpd_max")
    return features_df.filter(delinquency.isNotNull()).select(
        LOAN_KEY,
        to_flag(delinquency == 0).alias("paid"),
        is_held_out(LOAN_KEY, TEST_FRACTION, seed).alias("is_test"),
        *FEATURES,
    )


def _fit(training: DataFrame) -> PipelineModel:
    impute_sql = ", ".join(
        f"coalesce(double({name}), {MISSING_SENTINEL}D) AS filled_{name}"
        for name in FEATURES
    )
    # On a binary label, a regression tree makes the same splits as a Gini tree and predicts each leaf's
    # payment rate. Spark's classification tree merges leaves with the same majority class, which would
    # prune most of the tree because most loans are paid.
    tree = DecisionTreeRegressor(
        labelCol="paid",
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=MIN_LEAF_LOANS,
        maxBins=128,
        seed=1,
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"filled_{name}" for name in FEATURES], outputCol="features"
            ),
            tree,
        ]
    ).fit(training)


def _feature_importances(model: PipelineModel, _: DataFrame) -> dict[str, float]:
    return dict(zip(FEATURES, model.stages[-1].featureImportances.toArray().tolist()))


PAYMENT_TREE = Classifier("payment_tree", "paid", "p_paid", _fit, _feature_importances)
