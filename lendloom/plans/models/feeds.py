"""Quality metrics for the score feeds as delivered, regardless of their keys.

A feed's name prefix identifies its model, and that model's development feed is its baseline: 'new_oct' is
compared with 'new_dev'. The comparisons use window functions over a few aggregated rows per feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    rank,
    substring_index,
    when,
)

from lendloom.functions.dates import format_year_month
from lendloom.functions.labels import first_match
from lendloom.operators import evaluation
from lendloom.plans.scores.consolidation import BINS, delivered_bin

LABEL = "flag_takeup"
NUMERIC_FEATURES = [
    "balance_min_1m",
    "app_events_1m",
    "transfers_3m",
    "bureau_utilisation",
    "bureau_active_loans",
]
DEVICE_FEATURE = "device_make"

UNSTABLE_PSI = 0.25

# Conventional information value (IV) bands with exclusive upper bounds. Anything higher is 'very strong'.
PREDICTIVE_POWER = {"none": 0.02, "weak": 0.1, "medium": 0.3, "strong": 0.5}


def _baseline_value(col_name: str, condition: Column | bool = True) -> Column:
    model = substring_index("feed", "_", 1)
    is_baseline = (col("feed") == concat(model, lit("_dev"))) & condition
    return F.max(when(is_baseline, col(col_name))).over(Window.partitionBy(model))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Filter to rows with a known take-up label."""
    return df.filter(col(LABEL).isin(0, 1))


def _filter_evaluable(df: DataFrame, score_col: str) -> DataFrame:
    return filter_labelled(df).filter(col(score_col).between(0, 1))


def compute_discrimination(score_feeds: DataFrame) -> DataFrame:
    """Compute AUC, Gini and KS per feed and split, plus the AUC drop from the training split."""
    evaluable_df = _filter_evaluable(score_feeds, "scores")
    train_auc = _baseline_value("auc", col("split_tagging") == "train")
    return (
        evaluation.compute_discrimination_metrics(
            evaluable_df, ["feed", "split_tagging"], "scores", LABEL
        )
        .withColumnRenamed("positives", "takeups")
        .withColumn("auc_drop", train_auc - col("auc"))
    )


def compute_monthly_discrimination(scores: DataFrame) -> DataFrame:
    """Compute AUC, Gini and KS of the unified scores per source and month, plus the month-over-month AUC change.

    The change is null if the previous month has no labelled scores.
    """
    evaluable_df = _filter_evaluable(scores, "propensity_score").withColumn(
        "score_month", format_year_month("period")
    )
    month_window = Window.partitionBy("source").orderBy("score_month")
    month = col("score_month").cast("date")
    previous_auc = when(
        lag(month).over(month_window) == add_months(month, -1),
        lag("auc").over(month_window),
    )
    return (
        evaluation.compute_discrimination_metrics(
            evaluable_df, ["source", "score_month"], "propensity_score", LABEL
        )
        .withColumnRenamed("positives", "takeups")
        .withColumn("auc_change", col("auc") - previous_auc)
    )


def deciles(score_feeds: DataFrame) -> DataFrame:
    """Compute lift by score decile for each feed, re-binning the scores and ignoring the delivered bins."""
    lift_df = evaluation.compute_decile_lift(
        _filter_evaluable(score_feeds, "scores"), ["feed"], "scores", LABEL
    )
    return lift_df.withColumnsRenamed({"positives": "takeups", "rate": "takeup_rate"})


def compute_feature_woe(score_feeds: DataFrame) -> DataFrame:
    """Compute weight of evidence (WoE) per feed, feature and bin, treating take-up as the 'good' class."""
    return evaluation.compute_weight_of_evidence(
        filter_labelled(score_feeds),
        ["feed"],
        NUMERIC_FEATURES,
        [DEVICE_FEATURE],
        LABEL,
    )


def rank_features_by_iv(woe_df: DataFrame) -> DataFrame:
    """Return one row per feed and feature with its information value, predictive power band and rank."""
    iv = col("iv")
    power_band = first_match(
        {name: iv < bound for name, bound in PREDICTIVE_POWER.items()}, "very strong"
    )
    # Round so that features with equal IV stay tied regardless of floating-point summation order.
    rank_window = Window.partitionBy("feed").orderBy(F.round(iv, 9).desc())
    return (
        woe_df.groupBy("feed", "feature")
        .agg(count("*").alias("bins"), F.max(iv).alias("iv"))
        .withColumns(
            {"predictive_power": power_band, "place": rank().over(rank_window)}
        )
    )


def compute_psi(score_feeds: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each feed's bins against its development feed."""
    bin_shares = array(
        *[count_if(col("bin") == bin_number) / count("*") for bin_number in BINS]
    )
    return (
        score_feeds.select("feed", delivered_bin().alias("bin"))
        .dropna()
        .groupBy("feed")
        .agg(count("*").alias("scored"), bin_shares.alias("shares"))
        .withColumns(
            {
                f"baseline_{name}": _baseline_value(name)
                for name in ("feed", "scored", "shares")
            }
        )
        .filter(col("feed") != col("baseline_feed"))
        .withColumn(
            "psi",
            evaluation.population_stability_index(
                col("shares"), col("baseline_shares")
            ),
        )
        .select(
            "feed",
            "scored",
            "baseline_scored",
            "psi",
            (col("psi") >= UNSTABLE_PSI).alias("unstable"),
        )
    )
