"""Jobs that evaluate delivered models and train new ones."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE, FEATURE_MONTHS
from lendloom.plans.collection.population import STUDY_PERIOD, Period
from lendloom.plans.collection.study import CollectionStudy
from lendloom.plans.marts import DATE_PARTITION_COLUMNS, Marts
from lendloom.plans.models import carry_over, default_risk, feeds, payment, propensity
from lendloom.plans.models.training import holdout_split
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def model_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, Gini and KS of the delivered scores per feed and split, plus the AUC drop from training."""
    return feeds.compute_discrimination(Warehouse(spark, data_dir).score_feeds)


def model_monthly_decay(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Compute monthly AUC, Gini and KS to show when a model needs retraining."""
    return feeds.compute_monthly_discrimination(Marts(spark, data_dir, marts).scores())


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute take-up rate, lift and capture rate per feed and equal-frequency score decile."""
    return feeds.deciles(Warehouse(spark, data_dir).score_feeds)


def feature_woe_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bad rate, weight of evidence and information value for every model feature, per feed."""
    return feeds.compute_feature_woe(Warehouse(spark, data_dir).score_feeds)


def feature_power_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feed's features by information value and assign the conventional predictive power bands."""
    return feeds.rank_features_by_iv(feature_woe_iv(spark, data_dir))


def score_stability_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score drift (PSI) between each later feed and its model's development sample."""
    return feeds.compute_psi(Warehouse(spark, data_dir).score_feeds)


def payment_decision_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
    seed: int = 1,
) -> DataFrame:
    """Train a decision tree on first-month payment and predict the payment probability of each loan in the study."""
    loans = payment.examples(
        CollectionStudy(spark, data_dir, period, marts).model_features(), seed
    )
    scored_df = payment.PAYMENT_TREE.train_and_store(
        loans, holdout_split(), TableStore(spark, output)
    )
    return scored_df.drop(*payment.FEATURES)


def credit_default_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    seed: int = 1,
) -> DataFrame:
    """Train a logistic regression credit score and predict each borrower's probability of default."""
    warehouse = Warehouse(spark, data_dir)
    borrowers = default_risk.build_examples(
        warehouse.loans, warehouse.customers, warehouse.risk_scores, as_of, seed
    )
    return default_risk.CREDIT_SCORE.train_and_store(
        borrowers, holdout_split(), TableStore(spark, output)
    )


def takeup_propensity_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train the new-offer take-up model and score the train, test and out-of-time splits."""
    offers = propensity.examples(Warehouse(spark, data_dir).score_feeds)
    scored_df = propensity.TAKEUP_MODEL.train_and_store(
        offers, "split_tagging", TableStore(spark, output)
    )
    return scored_df.select(*propensity.BASE_COLUMNS, propensity.TAKEUP_MODEL.chance)


def carry_over_model_build(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
    months: Sequence[date] = FEATURE_MONTHS,
    train_through: date = carry_over.LAST_TRAINING_DAY,
    test_through: date = carry_over.LAST_TEST_DAY,
) -> DataFrame:
    """Build the take-up model for carry-over offers from the raw tables, score later months and validate it.

    Behavioural features are computed at the end of each of the ``months``. Writes ``carry_over_features``, the
    model, its scores and four reports: ``carry_over_auc``, ``_deciles``, ``_stability`` and ``_importances``.
    """
    tables = Marts(spark, data_dir, marts)
    store = TableStore(spark, output)
    warehouse = tables.warehouse
    behaviour_dfs = carry_over.build_monthly_behaviour(
        warehouse.app_events, warehouse.transactions, warehouse.balances, months
    )
    feature_matrix = carry_over.build_feature_matrix(
        tables.panel(), tables.scores(), behaviour_dfs, train_through, test_through
    )
    examples = store.publish(
        "carry_over_features", feature_matrix, partition_by=DATE_PARTITION_COLUMNS
    )
    scored_df = carry_over.CARRY_OVER_MODEL.train_and_store(
        examples, carry_over.SPLIT, store
    )
    deciles = store.publish(
        "carry_over_deciles", carry_over.build_decile_report(scored_df)
    )
    store.publish(
        "carry_over_stability", carry_over.build_stability_report(scored_df, deciles)
    )
    return scored_df
