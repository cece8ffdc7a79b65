"""Join propensity scores to offers on customer, source and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from lendloom.functions.dates import month_start
from lendloom.functions.labels import band
from lendloom.functions.measures import percent, rounded_percent
from lendloom.operators.joins import lookup_join
from lendloom.operators.ranking import first_per_key

JOIN_KEYS = ["customer_id", "source", "month"]

LOW, MEDIUM, HIGH, NO_SCORE = TIERS = (
    "Low (0-2)",
    "Medium (3-6)",
    "High (7-9)",
    "No Score",
)


def propensity_tier() -> Column:
    return band("propensity_score_bin", {LOW: 2, MEDIUM: 6}, HIGH, NO_SCORE)


def with_propensity(offers: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the month's latest score with its bin, model iteration and tier. Ties are broken by the highest score."""
    score_cols = ["propensity_score", "propensity_score_bin", "model_iteration"]
    order_by = [
        desc("period"),
        desc("propensity_score"),
        desc("propensity_score_bin"),
        "model_iteration",
    ]
    latest_scores = first_per_key(
        scores.withColumn("month", month_start("period")), JOIN_KEYS, order_by
    )
    offers_with_month = offers.withColumn("month", month_start("business_date"))
    return (
        lookup_join(
            offers_with_month,
            latest_scores.select(*JOIN_KEYS, *score_cols),
            JOIN_KEYS,
            shuffle_by=["customer_id"],
        )
        .withColumn("propensity_tier", propensity_tier())
        .drop("month")
    )


def compute_score_coverage(offers: DataFrame, scores: DataFrame) -> DataFrame:
    """Count offered customers with and without a binned score, by date, source and product."""
    scored_customers = (
        scores.filter(col("propensity_score_bin").isNotNull())
        .select("customer_id", "source", month_start("period").alias("month"))
        .distinct()
        .withColumn("scored", lit(True))
    )
    group_cols = ["business_date", "source", "product_code"]
    offered_customers = (
        offers.select(*group_cols, "customer_id")
        .distinct()
        .withColumn("month", month_start("business_date"))
    )
    return (
        lookup_join(offered_customers, scored_customers, JOIN_KEYS)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("customers"),
            count("scored").alias("customers_with_score"),
            count_if(col("scored").isNull()).alias("customers_without_score"),
        )
        .withColumn("coverage_pct", percent("customers_with_score", "customers"))
    )


def count_customers_by_product_bin(offers: DataFrame, scores: DataFrame) -> DataFrame:
    """Count distinct customers by product and score bin. A customer is counted in every bin they have been in."""
    product_total = F.sum("customers").over(Window.partitionBy("product_code"))
    return (
        with_propensity(offers, scores)
        .filter(col("propensity_score_bin").isNotNull())
        .groupBy("product_code", "propensity_score_bin")
        .agg(count_distinct("customer_id").alias("customers"))
        .withColumn("pct_within_product", rounded_percent("customers", product_total))
    )
