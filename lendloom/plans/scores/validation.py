"""Data quality checks on the unified score table: completeness, value range, bin distribution and monotonicity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnan,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from lendloom.functions.dates import format_year_month
from lendloom.functions.labels import first_match
from lendloom.functions.measures import any_row_matches, is_true, percent, share_pct
from lendloom.operators.reshape import create_literal_df
from lendloom.operators.statistics import approx_quartiles
from lendloom.plans.offers.rules import CARRY_OVER, NEW

SCORE_KEY = ["source", "customer_id", "period"]

# Each decile should hold about 10% of customers; shares outside this range are flagged.
EXPECTED_BIN_SHARE_PCT = (5, 20)


def _score_month() -> Column:
    return format_year_month("period").alias("score_month")


def _has_takeup() -> Column:
    return any_row_matches(col("flag_takeup") == 1)


def build_validation_report(scores: DataFrame, since: date, as_of: date) -> DataFrame:
    """Validate scores per month and source. Months from ``since`` to ``as_of`` are included even without scores."""
    join_keys = ["score_month", "source"]
    months = sequence(lit(since.replace(day=1)), lit(as_of), expr("interval 1 month"))
    expected = (
        create_literal_df(
            scores.sparkSession, [{"source": NEW}, {"source": CARRY_OVER}]
        )
        .withColumn("period", explode(months))
        .select(_score_month(), "source")
    )
    per_key = scores.groupBy(*SCORE_KEY).agg(
        F.count("*").alias("rows"),
        _has_takeup().alias("took_up"),
        count_if(~is_true(col("propensity_score").between(0, 1))).alias("bad_scores"),
        sort_array(collect_set("model_iteration")).alias("iterations"),
    )
    counts = {
        "score_rows": F.sum("rows"),
        "customers": count_distinct("customer_id"),
        "customers_disbursed": count_distinct(when(col("took_up"), col("customer_id"))),
        "duplicate_keys": count_if(col("rows") > 1),
        "bad_scores": F.sum("bad_scores"),
    }
    actual = per_key.groupBy(_score_month(), "source").agg(
        *[count.alias(name) for name, count in counts.items()],
        sort_array(array_distinct(flatten(collect_set("iterations")))).alias(
            "iterations"
        ),
    )
    has_errors = (col("duplicate_keys") > 0) | (col("bad_scores") > 0)
    return (
        actual.join(expected, join_keys, "full")
        .fillna(0, list(counts))
        .withColumn("iterations", coalesce("iterations", array()))
        .withColumn(
            "verdict",
            first_match(
                {"missing": col("score_rows") == 0, "failed": has_errors}, "passed"
            ),
        )
    )


def compute_bin_distribution(scores: DataFrame) -> DataFrame:
    """Compute each bin's share of customers per month, source and split, flagging shares far from 10%."""
    return (
        scores.groupBy(
            _score_month(), "source", "split_tagging", "propensity_score_bin"
        )
        .agg(count_distinct("customer_id").alias("customers"))
        .withColumn(
            "pct_of_month",
            share_pct("customers", "score_month", "source", "split_tagging"),
        )
        .withColumn("red_flag", ~col("pct_of_month").between(*EXPECTED_BIN_SHARE_PCT))
    )


def compute_iteration_distribution(scores: DataFrame) -> DataFrame:
    """Compute each bin's share of rows per model iteration, with its first and last period."""
    return (
        scores.groupBy("model_iteration", "propensity_score_bin")
        .agg(
            F.count("*").alias("score_rows"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .withColumn("pct_of_iteration", share_pct("score_rows", "model_iteration"))
    )


def check_takeup_monotonicity(scores: DataFrame) -> DataFrame:
    """Compute the customer take-up rate per source and bin, and compare it with the next lower bin."""
    bin_window = Window.partitionBy("source").orderBy("propensity_score_bin")
    return (
        scores.filter(col("propensity_score_bin").isNotNull())
        .groupBy("source", "propensity_score_bin", "customer_id")
        .agg(_has_takeup().alias("took_up"))
        .groupBy("source", "propensity_score_bin")
        .agg(
            F.count("*").alias("total_customers"),
            count_if("took_up").alias("customers_disbursed"),
        )
        .withColumn(
            "take_up_rate_pct", percent("customers_disbursed", "total_customers")
        )
        .withColumn("previous_rate_pct", lag("take_up_rate_pct").over(bin_window))
        .withColumn("rises", col("take_up_rate_pct") > col("previous_rate_pct"))
    )


def compute_score_ranges(scores: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quartiles per month and source, including out-of-range scores."""
    score = col("propensity_score")
    quartiles = approx_quartiles(score)
    return (
        scores.filter(score.isNotNull() & ~isnan(score))
        .groupBy(_score_month(), "source")
        .agg(
            F.count("*").alias("score_rows"),
            F.min(score).alias("min_score"),
            quartiles[0].alias("p25_score"),
            quartiles[1].alias("median_score"),
            quartiles[2].alias("p75_score"),
            F.max(score).alias("max_score"),
        )
    )


def compute_bin_migration(scores: DataFrame, first: str, second: str) -> DataFrame:
    """Build the bin migration matrix between two model iterations, matched on customer and period.

    Rows are pre-aggregated per bin and the counts multiplied, which avoids a row explosion from duplicates.
    Both iterations are collected in one pass: each customer and period has at most one count per bin and iteration.
    """
    iteration = col("model_iteration")

    def collect_bin_counts(iteration_name: str) -> Column:
        return collect_list(
            when(iteration == iteration_name, struct("propensity_score_bin", "count"))
        )

    return (
        scores.filter(iteration.isin(first, second))
        .groupBy("customer_id", "period", iteration, "propensity_score_bin")
        .count()
        .groupBy("customer_id", "period")
        .agg(
            collect_bin_counts(first).alias("of_first"),
            collect_bin_counts(second).alias("of_second"),
        )
        .select("of_second", inline("of_first").alias(f"{first}_bin", "first_rows"))
        .select("*", inline("of_second").alias(f"{second}_bin", "second_rows"))
        .groupBy(f"{first}_bin", f"{second}_bin")
        .agg(F.sum(col("first_rows") * col("second_rows")).alias("pairs"))
        .withColumn("pct", share_pct("pairs"))
    )
