"""Jobs that consolidate, validate and report on propensity scores."""

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lendloom.defaults import AS_OF_DATE, REPORTING_START
from lendloom.operators.checks import DataQualityError, duplicate_keys
from lendloom.plans.marts import SCORES_TABLE, Marts
from lendloom.plans.scores import attachment, ranges, risk, validation
from lendloom.plans.scores.consolidation import (
    FEEDS,
    ScoreFeed,
    filter_by_feeds,
    get_rejected_scores,
    unified_scores,
)
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The completed months in which both models were in use.
SCORED_PERIOD = (date(2025, 3, 1), date(2025, 10, 31))


def propensity_score_consolidation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    feeds: Sequence[ScoreFeed] = FEEDS,
    strict: bool = False,
) -> DataFrame:
    """Consolidate the score feeds into one typed table, quarantining rows with invalid keys.

    The new table is validated before it replaces the old one, and the validation report is stored. Missing
    or failed months are logged; with ``strict`` they fail the job and the old table is left unchanged.
    Downstream jobs given this ``output`` read the stored table until new feed data arrives. They then
    recompute the scores from the same ``feeds`` or, after a ``strict`` run, fail until this job is rerun.
    """
    tables = Marts(spark, data_dir, output=output)
    raw_scores = tables.warehouse.score_feeds
    store = tables.store

    def validate(scores: DataFrame) -> None:
        report = validation.build_validation_report(scores, REPORTING_START, as_of)
        failure_count = (
            store.publish("propensity_validation", report)
            .filter(col("verdict") != "passed")
            .count()
        )
        if failure_count:
            message = f"{failure_count} score months are missing or failed; see the table propensity_validation"
            if strict:
                raise DataQualityError(message)
            log.warning(message)

    store.publish(
        "propensity_rejects", get_rejected_scores(filter_by_feeds(raw_scores, feeds))
    )
    request = {"feeds": [astuple(feed) for feed in feeds], "strict": strict}
    return tables.publish(
        SCORES_TABLE,
        unified_scores(raw_scores, feeds),
        request,
        partition_by=["period"],
        check=validate,
    )


def propensity_validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Validate the score table by month and source, and publish the report and the duplicate keys."""
    scores = Marts(spark, data_dir, output).scores()
    store = TableStore(spark, output)
    store.publish(
        "propensity_duplicate_keys", duplicate_keys(scores, validation.SCORE_KEY)
    )
    return store.publish(
        "propensity_validation",
        validation.build_validation_report(scores, REPORTING_START, as_of),
    )


def score_duplicate_keys(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Return customers scored more than once for the same source and period, with their row counts."""
    return duplicate_keys(Marts(spark, data_dir, marts).scores(), validation.SCORE_KEY)


def score_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an invalid key by feed and rejection reason."""
    rejects = get_rejected_scores(Warehouse(spark, data_dir).score_feeds)
    return rejects.groupBy("feed", "reason").agg(count("*").alias("score_rows"))


def score_bin_distribution(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Compute each bin's share of customers by month, source and split, flagging skewed distributions."""
    return validation.compute_bin_distribution(Marts(spark, data_dir, marts).scores())


def score_iteration_comparison(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Return the bin distribution and period range of each model iteration."""
    return validation.compute_iteration_distribution(
        Marts(spark, data_dir, marts).scores()
    )


def score_takeup_monotonicity(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Check whether the take-up rate increases from each score bin to the next."""
    return validation.check_takeup_monotonicity(Marts(spark, data_dir, marts).scores())


def score_quantiles(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Compute the min, max and approximate quartiles of the scores per month and source."""
    return validation.compute_score_ranges(Marts(spark, data_dir, marts).scores())


def score_range_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    period: tuple[date, date] = (REPORTING_START, AS_OF_DATE),
    rebuild: bool = False,
) -> DataFrame:
    """Compute the min, max and approximate quartiles of the scores per source for every month range in the period.

    Results are merged from the monthly ``score_sketches``. New feed data replaces only the months it affects.
    """
    sketches = ranges.refresh_sketches(
        TableStore(spark, output), Warehouse(spark, data_dir), rebuild
    )
    return ranges.quartiles_for_all_ranges(sketches, *period)


def score_bin_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    first: str = "iter5",
    second: str = "iter6",
) -> DataFrame:
    """Build the bin migration matrix between two model iterations, matched on customer and period."""
    return validation.compute_bin_migration(
        Marts(spark, data_dir, marts).scores([first, second]), first, second
    )


def offer_score_attachment(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Join each month-end offer to its propensity score and tier."""
    tables = Marts(spark, data_dir, marts)
    offer_keys = tables.offers(as_of).select(
        "business_date", "loan_offer_id", "customer_id", "source"
    )
    return attachment.with_propensity(offer_keys, tables.scores())


def score_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Report score coverage of offered customers by date, offer source and product."""
    tables = Marts(spark, data_dir, marts)
    return attachment.compute_score_coverage(tables.offers(as_of), tables.scores())


def score_bins_by_product(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
    period: tuple[date, date] = SCORED_PERIOD,
) -> DataFrame:
    """Count offered customers by loan product and propensity bin."""
    tables = Marts(spark, data_dir, marts)
    offers = tables.aged_offers(as_of).filter(col("business_date").between(*period))
    return attachment.count_customers_by_product_bin(offers, tables.scores())


def score_risk_crosstab(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Cross-tabulate propensity bins with the risk bin from before the offer month, falling back to that month."""
    tables = Marts(spark, data_dir, marts)
    return risk.crosstab_by_month(tables.scores(), tables.warehouse.risk_scores)


def score_risk_by_application(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Cross-tabulate propensity bins with risk bins, matched on customer and bureau application."""
    tables = Marts(spark, data_dir, marts)
    return risk.crosstab_by_application(tables.scores(), tables.warehouse.risk_scores)


def decile_risk_concentration(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Check whether the high-propensity bins stay within their high-risk concentration thresholds."""
    tables = Marts(spark, data_dir, marts)
    return risk.compute_risk_concentration(tables.scores(), tables.warehouse.customers)
