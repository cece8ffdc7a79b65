"""Jobs that build the take-up dashboard's tables and reports."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE
from lendloom.functions.measures import share_pct
from lendloom.plans.marts import SCORES_TABLE, Marts
from lendloom.plans.offers.rules import is_enabled
from lendloom.plans.runs import has_consistent_lineage
from lendloom.plans.scores.attachment import with_propensity
from lendloom.plans.takeup import cube, customer_cube, definitions, measures, stages
from lendloom.plans.takeup.cube import (
    CUBE_DIMENSIONS,
    SUMMARY_DIMENSIONS,
    aggregate_takeup,
    with_sort_labels,
)
from lendloom.plans.takeup.disbursements import (
    aggregate_disbursements,
    with_disbursement,
)
from lendloom.sources.store import TableStore

OUTCOMES = "offer_outcomes"
CUBE = "takeup_cube"
SUMMARY = "takeup_monthly_summary"
CUSTOMER_CUBE = "takeup_customer_cube"


def _load_outcomes(
    tables: Marts, load_offers: Callable[[date], DataFrame], as_of: date, **request
) -> DataFrame:
    """Load outcomes for completed months from the stored table, or else compute them using ``load_offers``."""
    all_outcomes = tables.stored_or(
        OUTCOMES,
        lambda: cube.offer_outcomes(load_offers(as_of), tables.warehouse.loans),
        as_of=as_of,
        **request,
    )
    return cube.filter_completed_months(all_outcomes, as_of)


def _load_scored_outcomes(tables: Marts, as_of: date) -> DataFrame:
    def load_scored_offers(as_of_date: date) -> DataFrame:
        return with_propensity(tables.attributed_offers(as_of_date), tables.scores())

    return _load_outcomes(tables, load_scored_offers, **tables.scored_request(as_of))


def takeup_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    resume: bool = True,
    keep_fresh: bool = False,
) -> DataFrame:
    """Rebuild all dashboard tables from the raw tables and return the take-up cube.

    Writes ``offer_snapshot``, ``offer_demographics``, ``offer_campaigns``, ``offer_outcomes``,
    ``takeup_cube`` and ``takeup_monthly_summary``. An interrupted refresh resumes after its last completed table.
    Scores are read from the validated ``propensity_score_consolidation`` table if ``output`` contains it, or
    recomputed from its feeds if new data has arrived since. The same applies to customers and ``person_bridge``.
    With ``keep_fresh``, the refresh starts at the first table whose raw inputs or scores have changed.
    """
    tables = Marts(spark, data_dir, output, output=output)
    with tables.run(
        "takeup_dashboard", resume=resume, keep_fresh=keep_fresh, as_of=as_of
    ) as run:
        offers = stages.store_offer_stages(run, tables, as_of).campaign
        run.depend_on(**tables.scored_request(as_of))
        all_outcomes = run.stage(
            OUTCOMES,
            lambda: cube.offer_outcomes(
                with_propensity(offers, tables.scores()), tables.warehouse.loans
            ),
            keeps_rows="Score and disbursement attachment",
        )
        outcomes = cube.filter_completed_months(all_outcomes, as_of)
        cells = run.stage(
            CUBE, lambda: with_sort_labels(aggregate_takeup(outcomes, CUBE_DIMENSIONS))
        )
        run.stage(
            SUMMARY,
            lambda: with_sort_labels(aggregate_takeup(outcomes, SUMMARY_DIMENSIONS)),
        )
    return cube.drop_sort_labels(cells)


def takeup_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Publish the summary of offered customers, limits and take-up rates by month, source and campaign."""
    tables = Marts(spark, data_dir)
    summary = aggregate_takeup(
        _load_outcomes(tables, tables.attributed_offers, as_of), SUMMARY_DIMENSIONS
    )
    return TableStore(spark, output).publish(SUMMARY, with_sort_labels(summary))


def offer_disbursement_match(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Join each month-end offer to its subsequent disbursement and limit utilisation."""
    tables = Marts(spark, data_dir, marts)
    offer_keys = tables.offers(as_of).select(
        "business_date", "loan_offer_id", "customer_id", "key_date"
    )
    return with_disbursement(
        offer_keys, aggregate_disbursements(tables.warehouse.loans)
    ).drop("key_date")


def takeup_measure_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Roll up the cube's dashboard measures by month, source and campaign, including subtotals."""
    tables = Marts(spark, data_dir, marts)
    cells = tables.stored_or(
        CUBE,
        lambda: aggregate_takeup(_load_scored_outcomes(tables, as_of), CUBE_DIMENSIONS),
        **tables.scored_request(as_of),
    )
    return measures.roll_up(cells, SUMMARY_DIMENSIONS)


def takeup_any_grain_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    grain: Sequence[str] | None = None,
) -> DataFrame:
    """Compute exact distinct customers and take-up for all 128 grouping sets of seven dimensions, or for ``grain``.

    Results come solely from ``takeup_customer_cube``, which stores each cell's customers as bitmaps. The cube is
    built only if it is missing or stale in ``output``, reusing the outcomes of a dashboard refresh when available.
    """
    tables = Marts(spark, data_dir, output, output=output)
    request = tables.scored_request(as_of)

    def build_cube() -> DataFrame:
        return tables.publish(
            CUSTOMER_CUBE,
            customer_cube.build_cells(_load_scored_outcomes(tables, as_of)),
            request,
        )

    cells = tables.stored_or(CUSTOMER_CUBE, build_cube, **request)
    return (
        customer_cube.takeup_at_every_grain(cells)
        if grain is None
        else customer_cube.takeup_at_grain(cells, grain)
    )


def takeup_stage_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Reconcile counts across the stored refresh stages to find where offers are dropped or duplicated.

    If ``output`` holds a refresh for the same raw directory and date, its tables are checked. The stages are
    rebuilt first if they are missing, stale, built with different parameters or written by different runs.
    """
    tables = Marts(spark, data_dir, output, output=output)
    versions = [tables.version(table, as_of=as_of) for table in stages.TABLES]
    if not (all(versions) and has_consistent_lineage(versions)):
        with tables.run("takeup_stages", as_of=as_of) as run:
            stages.store_offer_stages(run, tables, as_of)
    counts = stages.reconcile_stages(
        stages.OfferStages(*map(tables.store.read, stages.TABLES))
    )
    return tables.store.publish("takeup_stage_reconciliation", counts)


def takeup_overcount_check(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Measure how much summing the cube's cells overcounts distinct customers in each month."""
    return cube.compute_customer_overcount(
        _load_scored_outcomes(Marts(spark, data_dir, marts), as_of)
    )


def takeup_by_age_tier(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Aggregate take-up by month, product and customer age tier."""
    tables = Marts(spark, data_dir, marts)
    return aggregate_takeup(
        _load_outcomes(tables, tables.aged_offers, as_of),
        ["offer_month", "product_code", "age_tier"],
    )


def takeup_by_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Aggregate actual take-up by campaign segment and propensity bin to show whether high scores convert."""
    outcomes = _load_scored_outcomes(Marts(spark, data_dir, marts), as_of)
    report = aggregate_takeup(
        outcomes, ["campaign_segment", "propensity_tier", "propensity_score_bin"]
    )
    return report.withColumn(
        "pct_of_segment", share_pct("total_customers", "campaign_segment")
    )


def offer_month_definition_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Compare customer counts and take-up rates when offers are grouped by snapshot, agreement or effective month."""
    tables = Marts(spark, data_dir, marts)
    outcomes = with_disbursement(
        tables.offers(as_of), aggregate_disbursements(tables.warehouse.loans)
    )
    return definitions.takeup_by_definition(
        outcomes, tables.warehouse.offers.filter(is_enabled())
    )
