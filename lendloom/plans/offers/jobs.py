"""Loan offer jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE
from lendloom.plans.marts import DATE_PARTITION_COLUMNS, DEMOGRAPHICS, SNAPSHOT, Marts
from lendloom.plans.offers import current, diagnostics, snapshot
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def offer_base_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Publish each customer's latest open offer per month-end, with its limit, effective date and source."""
    marts = Marts(spark, data_dir, output=output)
    return marts.publish(
        SNAPSHOT,
        marts.offers(as_of),
        {"as_of": as_of},
        partition_by=DATE_PARTITION_COLUMNS,
    )


def offer_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Publish the month-end offers with the customer's age and age tier."""
    marts = Marts(spark, data_dir, output=output)
    stored_df = marts.publish(
        DEMOGRAPHICS,
        marts.aged_offers(as_of),
        {"as_of": as_of},
        partition_by=DATE_PARTITION_COLUMNS,
    )
    return stored_df.select(
        "business_date",
        "loan_offer_id",
        "customer_id",
        "product_code",
        "age",
        "age_tier",
    )


def offer_renewal_split(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return the offers created or renewed in each month. A customer may have one of each."""
    return snapshot.get_created_or_renewed_offers(
        Warehouse(spark, data_dir).offers, as_of
    )


def offer_continuity_flags(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Flag offers as new or continuing, based on whether the customer had the same product enabled a month earlier."""
    return snapshot.build_continuity_flags(Warehouse(spark, data_dir).offers, as_of)


def carry_over_cohort_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open offers at each month-end, split into new, carried over and renewed."""
    return snapshot.compute_cohort_sizes(Warehouse(spark, data_dir).offers)


def offer_date_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often enabled offers have no agreement date, and the gap between agreement and snapshot dates."""
    return diagnostics.summarize_agreement_gaps(Warehouse(spark, data_dir).offers)


def offer_creation_calendar(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Summarize the ``as_of`` offers by creation date, showing each batch and the tenure of its customers."""
    warehouse = Warehouse(spark, data_dir)
    return diagnostics.summarize_by_creation_day(
        warehouse.offers, warehouse.customers, as_of
    )


def offer_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF_DATE,
    size: int = 20,
    seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of the previous month-end's enabled offers for manual review."""
    month_end = as_of.replace(day=1) - timedelta(days=1)
    return diagnostics.sample_offers_for_audit(
        Warehouse(spark, data_dir).offers, month_end, size, seed
    )


def offer_current_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dates_per_merge: int = 1
) -> DataFrame:
    """Upsert the snapshot dates not yet loaded into the current-state offer table.

    By default dates are loaded one at a time, so an interruption loses at most one. Offers that ended earlier are
    not rewritten. A larger ``dates_per_merge`` backfills in fewer steps and produces the same table.
    """
    return current.load_missing_dates(
        TableStore(spark, output), Warehouse(spark, data_dir).offers, dates_per_merge
    )
