"""Portfolio-level metrics: vintage curves, arrears, non-performing loan (NPL) ratio and product profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, datediff

from lendloom.functions.dates import is_month_end, format_year_month
from lendloom.functions.measures import mean, sum_money, percent, safe_divide
from lendloom.operators.ranking import get_latest_snapshot
from lendloom.plans.credit.facilities import FACILITY_DATE_KEY, impairment

DEFAULT_THRESHOLD_DAYS = 30
NON_PERFORMING_GRADES = (3, 4, 5)
HEALTHY_NPL_PCT = 5
DAYS_PER_MONTH = 30


def build_vintage_curves(loans: DataFrame) -> DataFrame:
    """Compute month-end loan status counts and the default rate by booking month and months on book."""
    status = col("status")
    close_reason = col("close_reason")
    return (
        loans.filter(
            is_month_end("business_date")
            & col("start_date").isNotNull()
            & col("mob").isNotNull()
        )
        .groupBy(format_year_month("start_date").alias("cohort_month"), "mob")
        .agg(
            count("*").alias("cohort_size"),
            count_if(status == "ACTIVE").alias("active_loans"),
            count_if((status == "CLOSED") & (close_reason == "NORMAL")).alias(
                "paid_loans"
            ),
            count_if((status == "CLOSED") & (close_reason == "WO")).alias("wo_loans"),
            count_if(col("days_past_due") > DEFAULT_THRESHOLD_DAYS).alias("defaulted"),
        )
        .withColumn("default_rate", safe_divide("defaulted", "cohort_size"))
    )


def compute_arrears_distribution(loans: DataFrame) -> DataFrame:
    """Count active loans by date and arrears bucket. Null or negative days past due count only in the total."""
    dpd = col("days_past_due")
    return (
        loans.filter(col("status") == "ACTIVE")
        .groupBy("business_date")
        .agg(
            count("*").alias("total_active_loans"),
            count_if(dpd == 0).alias("current_loans"),
            count_if(dpd.between(1, 30)).alias("dpd1_30"),
            count_if(dpd.between(31, 60)).alias("dpd31_60"),
            count_if(dpd > 60).alias("dpd60_plus"),
        )
    )


def compute_non_performing_share(facilities: DataFrame) -> DataFrame:
    """Compute the drawn balance, NPL ratio and impairment coverage by date and product."""
    outstanding = -col("outstanding")
    return (
        facilities.filter(col("outstanding").isNotNull())
        .select(
            *FACILITY_DATE_KEY,
            "deal_type",
            "outstanding",
            "collectability",
            impairment().alias("impairment")
        )
        .distinct()
        .groupBy("business_date", "deal_type")
        .agg(
            sum_money(outstanding).alias("total_balance"),
            sum_money(
                outstanding, col("collectability").isin(*NON_PERFORMING_GRADES)
            ).alias("npl_balance"),
            sum_money("impairment").alias("impairment"),
        )
        .withColumn("npl_ratio_pct", percent("npl_balance", "total_balance"))
        .withColumn("coverage_pct", percent("impairment", "npl_balance"))
        .withColumn("healthy", col("npl_ratio_pct") < HEALTHY_NPL_PCT)
    )


def build_product_profile(facilities: DataFrame) -> DataFrame:
    """Summarise the latest snapshot by facility type and product, with average limit, balance and tenor."""
    return (
        get_latest_snapshot(facilities)
        .dropDuplicates(["facility_reference"])
        .groupBy("facility_type", "deal_type")
        .agg(
            count("*").alias("facilities"),
            count_distinct("cif").alias("customers"),
            count_if(col("outstanding") < 0).alias("drawn_facilities"),
            mean("plafond").alias("avg_limit"),
            mean(-col("outstanding")).alias("avg_outstanding"),
            F.min("start_date").alias("earliest_start"),
            F.max("start_date").alias("latest_start"),
            avg(datediff("maturity_date", "start_date")).alias("avg_tenor_days"),
        )
        .withColumn("avg_tenor_months", col("avg_tenor_days") / DAYS_PER_MONTH)
    )
