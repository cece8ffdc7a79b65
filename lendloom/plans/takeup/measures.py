"""The dashboard's semantic layer: named measures over the cube's cells, valid at any grain.

Rates are recomputed from sums and never averaged. Customer counts are summed across cells, so a customer
in two cells is counted twice; use ``cube.aggregate_takeup`` when exact distinct counts are needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, grouping_id

from lendloom.functions.measures import to_millions, percent, safe_divide, total
from lendloom.operators.reshape import create_literal_df

LOWEST_HIGH_PROPENSITY_BIN = 7

HEADLINE_MEASURES = (
    "total_customers",
    "customers_disbursed",
    "customers_not_disbursed",
    "total_limit_millions",
    "take_up_rate_pct_by_customer",
    "take_up_rate_pct_by_limit",
    "avg_limit_per_customer",
    "pct_high_propensity_customers",
)


def build_measures(measure_names: Sequence[str]) -> list[Column]:
    """Return the named measures as aggregate expressions, for ``cube.groupBy(...).agg(*build_measures(...))``."""
    customers = F.sum("total_customers")
    customers_disbursed = F.sum("customers_disbursed")
    limit_offered = F.sum("total_limit")
    limit_disbursed = F.sum("total_limit_disbursed")
    high_propensity_customers = total(
        "total_customers", col("propensity_score_bin") >= LOWEST_HIGH_PROPENSITY_BIN
    )
    measure_exprs = {
        "total_customers": customers,
        "customers_disbursed": customers_disbursed,
        "customers_not_disbursed": customers - customers_disbursed,
        "total_limit": limit_offered,
        "total_limit_millions": to_millions(limit_offered),
        "total_limit_disbursed": limit_disbursed,
        "total_limit_disbursed_millions": to_millions(limit_disbursed),
        "take_up_rate_pct_by_customer": percent(customers_disbursed, customers),
        "take_up_rate_pct_by_limit": percent(limit_disbursed, limit_offered),
        "avg_limit_per_customer": safe_divide(limit_offered, customers),
        "avg_disbursed_per_customer": safe_divide(limit_disbursed, customers_disbursed),
        "pct_high_propensity_customers": percent(high_propensity_customers, customers),
    }
    return [measure_exprs[name].alias(name) for name in measure_names]


def roll_up(
    cube: DataFrame,
    dimensions: Sequence[str],
    measure_names: Sequence[str] = HEADLINE_MEASURES,
) -> DataFrame:
    """Aggregate measures by each prefix of ``dimensions``; ``grain`` is the number of dimensions a row groups by."""
    grain = (len(dimensions) - bit_count(grouping_id())).alias("grain")
    rollup_df = cube.rollup(*dimensions).agg(grain, *build_measures(measure_names))
    # Spark omits the grand total row when the cube is empty.
    return rollup_df.join(
        create_literal_df(cube.sparkSession, [{"grain": 0}]), "grain", "full"
    )
