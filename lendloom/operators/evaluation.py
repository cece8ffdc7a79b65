"""Exact metrics for how well scores and features separate a binary (0/1) label.

Rows are first counted per distinct value, and ranks come from distributed running totals, so no metric
needs to pre-bin its input, compare rows pairwise or sort a whole group in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log,
    min_by,
    nanvl,
    when,
    zeroifnull,
    zip_with,
)

from lendloom.functions.measures import percent, safe_divide
from lendloom.operators.cumulative import with_running_totals
from lendloom.operators.reshape import explode_records

# Lower bound on bin shares, because an empty bin would make the PSI infinite.
MIN_BIN_SHARE = 0.0001


def _count_labels(df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )


def _with_decile(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``decile``, based on the fraction of the group's rows with a lower value. Null values get a null decile."""
    has_value = col(value_col).isNotNull()
    ranked_count = when(has_value, col("positives") + col("negatives")).otherwise(0)
    totals_df = with_running_totals(
        counts_df.withColumn("ranked", ranked_count), group_cols, value_col, ["ranked"]
    )
    decile = expr("10 * ranked_below div nullif(ranked_total, 0)").cast("int")
    return totals_df.withColumn("decile", when(has_value, decile))


def compute_discrimination_metrics(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``scored``, ``positives``, ``auc``, ``gini`` and ``ks`` per group.

    AUC, Gini and KS are null if the group contains only one class.
    """
    counts_df = _count_labels(df, [*group_cols, score_col], label_col)
    positives = col("positives")
    negatives = col("negatives")
    # Each positive is concordant with every lower-scored negative; ties count as half.
    concordant_pairs = positives * (col("negatives_below") + negatives / 2)
    positive_cdf = safe_divide(col("positives_below") + positives, "positives_total")
    negative_cdf = safe_divide(col("negatives_below") + negatives, "negatives_total")
    auc = safe_divide(
        F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
    )
    return (
        with_running_totals(
            counts_df, group_cols, score_col, ["positives", "negatives"]
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(positives + negatives).alias("scored"),
            F.sum(positives).alias("positives"),
            auc.alias("auc"),
            (2 * auc - 1).alias("gini"),
            F.max(F.abs(positive_cdf - negative_cdf)).alias("ks"),
        )
    )


def compute_decile_lift(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute the positive rate, lift and capture rate per group and score decile. Tied scores share a decile."""
    deciles_df = (
        _with_decile(
            _count_labels(df, [*group_cols, score_col], label_col),
            group_cols,
            score_col,
        )
        .groupBy(*group_cols, "decile")
        .agg(
            F.sum("ranked").alias("scored"),
            F.sum("positives").alias("positives"),
            F.min(score_col).alias("min_score"),
            F.max(score_col).alias("max_score"),
        )
        .withColumn("rate", safe_divide("positives", "scored"))
    )
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(desc("decile"))
    overall_rate = safe_divide(
        F.sum("positives").over(group_window), F.sum("scored").over(group_window)
    )
    cumulative_rate = safe_divide(
        F.sum("positives").over(running_window), F.sum("scored").over(running_window)
    )
    return deciles_df.withColumns(
        {
            "lift": safe_divide("rate", overall_rate),
            "cumulative_lift": safe_divide(cumulative_rate, overall_rate),
            "captured": safe_divide(
                F.sum("positives").over(running_window),
                F.sum("positives").over(group_window),
            ),
            "ratio_to_lowest": safe_divide(
                "rate", min_by("rate", "decile").over(group_window)
            ),
        }
    )


def compute_weight_of_evidence(
    df: DataFrame,
    group_cols: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Compute goods (label 1), bads (label 0) and ``woe`` per group, feature and bin, plus the feature's ``iv``.

    Numeric features are binned by decile and categorical features by value. Null and NaN go into the null
    bin. A bin missing either class has a null WoE and does not contribute to the information value.
    """
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    feature_values = explode_records(
        [
            {"feature": name, "number": nanvl(name, null_double), "text": null_string}
            for name in numeric_cols
        ]
        + [
            {"feature": name, "number": null_double, "text": col(name)}
            for name in categorical_cols
        ]
    )
    feature_keys = [*group_cols, "feature"]
    counts_df = _count_labels(
        df.select(*group_cols, label_col, feature_values),
        [*feature_keys, "number", "text"],
        label_col,
    )
    bins_df = (
        _with_decile(counts_df, feature_keys, "number")
        .groupBy(
            *feature_keys, coalesce("text", col("decile").cast("string")).alias("bin")
        )
        .agg(F.sum("positives").alias("goods"), F.sum("negatives").alias("bads"))
    )
    window = Window.partitionBy(*feature_keys)
    goods, bads = col("goods"), col("bads")
    good_share = safe_divide(goods, F.sum(goods).over(window))
    bad_share = safe_divide(bads, F.sum(bads).over(window))
    return (
        bins_df.withColumns(
            {
                "bad_rate_pct": percent(bads, goods + bads),
                "woe": when(
                    (goods > 0) & (bads > 0), log(safe_divide(good_share, bad_share))
                ),
                "_gap": good_share - bad_share,
            }
        )
        .withColumn("iv", F.sum(zeroifnull(col("_gap") * col("woe"))).over(window))
        .drop("_gap")
    )


def population_stability_index(
    actual_shares: Column, expected_shares: Column
) -> Column:
    """Compute the population stability index (PSI) from two arrays of bin shares."""

    def compute_bin_psi(actual: Column, expected: Column) -> Column:
        actual, expected = (
            greatest(share, lit(MIN_BIN_SHARE)) for share in (actual, expected)
        )
        return (actual - expected) * log(actual / expected)

    contributions = zip_with(actual_shares, expected_shares, compute_bin_psi)
    return aggregate(contributions, lit(0.0), lambda acc, x: acc + x)
