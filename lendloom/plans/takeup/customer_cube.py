"""Take-up cube that stores customers as bitmaps, giving exact distinct counts for any slice and grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lendloom.functions.measures import to_money
from lendloom.operators.bitmaps import BitmapCube
from lendloom.plans.takeup.cube import SUMMARY_DIMENSIONS, with_rates

DIMENSIONS = [
    *SUMMARY_DIMENSIONS,
    "product_code",
    "risk_bracket",
    "limit_tier",
    "propensity_tier",
]
BITMAP_CUBE = BitmapCube(
    DIMENSIONS, sets=["offered", "disbursed"], sums=["limit_offered", "limit_disbursed"]
)


def build_cells(outcomes: DataFrame) -> DataFrame:
    """Build the bitmap cube from offer outcomes. The result contains no customer IDs."""
    is_disbursed = col("flag_disburse") == 1
    limit = col("limit_offer")
    measures = {
        "offered": lit(True),
        "disbursed": is_disbursed,
        "limit_offered": limit,
        "limit_disbursed": when(is_disbursed, limit),
    }
    return BITMAP_CUBE.build(outcomes, "customer_id", measures)


def takeup_at_grain(cells: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate take-up to ``grain``. Filter ``cells`` first for a slice, such as a quarter or a few products."""
    return _build_takeup_report(BITMAP_CUBE.at_grain(cells, grain), grain)


def takeup_at_every_grain(cells: DataFrame) -> DataFrame:
    return _build_takeup_report(
        BITMAP_CUBE.at_every_grain(cells), ["grain", *DIMENSIONS]
    )


def _build_takeup_report(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_rates(
        totals.select(
            *keys,
            col("offered").alias("total_customers"),
            to_money("limit_offered").alias("total_limit"),
            col("disbursed").alias("customers_disbursed"),
            to_money("limit_disbursed").alias("total_limit_disbursed"),
        )
    )
