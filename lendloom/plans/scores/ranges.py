"""Score quantiles over any month range, merged from one stored sketch per month and source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from lendloom.functions.dates import is_in_dates, format_year_month, month_start
from lendloom.operators.sketches import merge_quantile_sketches, build_quantile_sketches
from lendloom.plans.refresh import refresh_changed_dates
from lendloom.plans.scores.consolidation import unified_scores
from lendloom.sources.inventory import FileInventory
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse

SKETCHES = "score_sketches"
INVENTORY = "score_feed_files"
RAW_TABLE = "propensity_feeds"
QUARTILES = {"p25_score": 0.25, "median_score": 0.5, "p75_score": 0.75}


def _scores(deliveries: DataFrame) -> DataFrame:
    return unified_scores(deliveries).select(
        month_start("period").alias("month"), "source", "propensity_score"
    )


def refresh_sketches(
    store: TableStore, warehouse: Warehouse, rebuild: bool = False
) -> DataFrame:
    """Incrementally refresh the stored sketches, recomputing only the months whose scores have changed."""
    inventory = FileInventory(
        store, INVENTORY, warehouse, {RAW_TABLE: _scores}, rebuild
    )

    def build_sketches(months: Sequence[date]) -> DataFrame:
        scores = _scores(inventory.raw_rows(RAW_TABLE, months)).filter(
            is_in_dates("month", months)
        )
        return build_quantile_sketches(scores, ["month", "source"], "propensity_score")

    return refresh_changed_dates(
        store, SKETCHES, "month", inventory.digests(RAW_TABLE), build_sketches, rebuild
    )


def quartiles_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Compute score quartiles per source from the month of ``start`` through the month of ``end``."""
    return _build_quartile_report(
        sketches.filter(col("month").between(start.replace(day=1), end)), ["source"]
    )


def quartiles_for_all_ranges(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Compute score quartiles per source for every non-empty month range between ``start`` and ``end``."""
    month = col("month")
    step = expr("INTERVAL 1 MONTH")
    start = lit(start.replace(day=1))
    end = lit(end)
    range_sketches = (
        sketches.filter(month.between(start, end))
        .withColumn("first_month", explode(sequence(start, month, step)))
        .withColumn("last_month", explode(sequence(month, end, step)))
        .withColumns(
            {bound: format_year_month(bound) for bound in ("first_month", "last_month")}
        )
    )
    return _build_quartile_report(
        range_sketches, ["first_month", "last_month", "source"]
    )


def _build_quartile_report(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    column_mapping = {
        "values": "score_rows",
        "lowest": "min_score",
        "highest": "max_score",
    }
    return merge_quantile_sketches(sketches, keys, QUARTILES).withColumnsRenamed(
        column_mapping
    )
