"""Take-up model for new offers, trained on the features included in the score feeds."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, stddev_pop

from lendloom.plans.models.feeds import (
    DEVICE_FEATURE,
    LABEL,
    NUMERIC_FEATURES,
    filter_labelled,
)
from lendloom.plans.models.training import Classifier

DEVELOPMENT_FEEDS = ("new_dev", "new_oot")
SPLITS = ("train", "test", "oot")
BASE_COLUMNS = ["feed", "primary_key", "split_tagging", LABEL]

# Feature hashing handles unseen device makes without maintaining a vocabulary or dropping rows.
DEVICE_HASH_BUCKETS = 256


def examples(score_feeds: DataFrame) -> DataFrame:
    """Select labelled new offers and their features, excluding the delivered scores to prevent leakage."""
    return (
        filter_labelled(score_feeds)
        .filter(
            F.col("feed").isin(*DEVELOPMENT_FEEDS)
            & F.col("split_tagging").isin(*SPLITS)
        )
        .filter(F.col("primary_key").isNotNull())
        .select(*BASE_COLUMNS, *NUMERIC_FEATURES, DEVICE_FEATURE)
    )


def log_feature_expressions(feature: str) -> dict[str, str]:
    """Return SQL expressions for a signed log transform, which compresses long tails, and a finite-value indicator."""
    is_finite = f"abs({feature}) < double('inf')"
    return {
        f"log_{feature}": f"if({is_finite}, sign({feature}) * log1p(abs({feature})), 0D)",
        f"has_{feature}": f"if({is_finite}, 1D, 0D)",
    }


def _fit(training: DataFrame) -> PipelineModel:
    terms = {
        name: expr
        for feature in NUMERIC_FEATURES
        for name, expr in log_feature_expressions(feature).items()
    }
    terms_sql = ", ".join(f"{expr} AS {name}" for name, expr in terms.items())
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {terms_sql}, lower(trim({DEVICE_FEATURE})) AS make FROM __THIS__"
            ),
            FeatureHasher(
                inputCols=["make"],
                outputCol="make_slots",
                numFeatures=DEVICE_HASH_BUCKETS,
            ),
            VectorAssembler(inputCols=[*terms, "make_slots"], outputCol="features"),
            LogisticRegression(
                labelCol=LABEL, family="binomial", regParam=0.001, tol=1e-5
            ),
        ]
    ).fit(training)


def _feature_importances(model: PipelineModel, rows: DataFrame) -> dict[str, float]:
    """Return the standard deviation of each feature's log-odds contribution, using the residual for device make."""
    *_, assembler, lr_model = model.stages
    weights = dict(
        zip(assembler.getInputCols(), lr_model.coefficients.toArray().tolist())
    )
    contributions = {
        name: sum(weights[term] * F.col(term) for term in log_feature_expressions(name))
        for name in NUMERIC_FEATURES
    }
    contributions[DEVICE_FEATURE] = vector_to_array(F.col("rawPrediction"))[1] - sum(
        contributions.values()
    )
    stddevs = [
        nanvl(stddev_pop(col), lit(0.0)).alias(name)
        for name, col in contributions.items()
    ]
    return model.transform(rows).agg(*stddevs).first().asDict()


TAKEUP_MODEL = Classifier(
    "takeup_propensity", LABEL, "propensity", _fit, _feature_importances
)
