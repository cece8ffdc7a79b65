"""Customer and person-level jobs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE, REVIEW_DATE
from lendloom.operators.checks import compute_field_completeness
from lendloom.plans.customers import lending, onboarding, persons, profiles
from lendloom.plans.customers.systems import is_active
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def customer_master_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Publish one master record per person, listing their active records across all core systems."""
    registry = persons.build_master_registry(
        Warehouse(spark, data_dir).customers, as_of
    )
    return TableStore(spark, output).publish("customer_master_registry", registry)


def customer_registry_records(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return the master registry with one row per record, which scales to any number of records per national ID."""
    return persons.build_registry_records(Warehouse(spark, data_dir).customers, as_of)


def person_platform_paths(
    spark: SparkSession, data_dir: str, *, day: date = REVIEW_DATE
) -> DataFrame:
    """Summarise persons and their average balance by the order in which they joined the core systems."""
    return persons.summarize_platform_paths(Warehouse(spark, data_dir).customers, day)


def person_platform_counts(
    spark: SparkSession, data_dir: str, *, day: date = REVIEW_DATE
) -> DataFrame:
    """Count persons by number of core systems, with records per person as a measure of duplication."""
    return persons.count_persons_by_platform_count(
        Warehouse(spark, data_dir).customers, day
    )


def name_link_audit(
    spark: SparkSession, data_dir: str, *, day: date = REVIEW_DATE
) -> DataFrame:
    """Compare name matching with national ID matching for linking lending accounts to app accounts."""
    return persons.count_name_matches(Warehouse(spark, data_dir).customers, day)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that are transitively linked by shared national IDs or phone numbers."""
    return persons.find_linked_groups(Warehouse(spark, data_dir).customers)


def onboarding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly onboarding by core system: customers, persons, units, partners and balance coverage."""
    warehouse = Warehouse(spark, data_dir)
    return onboarding.build_monthly_report(warehouse.customers, warehouse.balances)


def onboarding_daily_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers onboarded per day, with the week of the month and a month-to-date total."""
    return onboarding.count_daily_onboarding(Warehouse(spark, data_dir).customers)


def customer_balance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active customers present in the balance ledger, by system and month-end."""
    warehouse = Warehouse(spark, data_dir)
    return onboarding.compute_balance_coverage(warehouse.customers, warehouse.balances)


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise new customers and their deposits by acquisition partner and month."""
    warehouse = Warehouse(spark, data_dir)
    return onboarding.summarize_channel_value(warehouse.customers, warehouse.balances)


def customer_360(
    spark: SparkSession, data_dir: str, *, day: date = REVIEW_DATE
) -> DataFrame:
    """Build one profile per customer, combining accounts, term deposits and transactions."""
    warehouse = Warehouse(spark, data_dir)
    return profiles.build_customer_overview(
        warehouse.customers, warehouse.balances, warehouse.transactions, day
    )


def customer_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's balance changes between consecutive snapshots since onboarding."""
    return profiles.compute_balance_changes(Warehouse(spark, data_dir).customers)


def customer_segment_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment active customers by risk status and balance tier, broken down by system, province and watch list."""
    return profiles.summarize_segments(Warehouse(spark, data_dir).customers)


def customer_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each profile field for active customers, per snapshot date."""
    active_customers = Warehouse(spark, data_dir).customers.filter(is_active())
    return compute_field_completeness(
        active_customers, ["business_date"], profiles.PROFILE_FIELDS
    )


def customer_profile_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF_DATE,
    regions: Mapping[str, Sequence[str]] = profiles.REGIONS,
    operators: Mapping[str, Sequence[str]] = profiles.MOBILE_OPERATORS,
) -> DataFrame:
    """Derive each customer's generation, months on book, metropolitan-region flags and mobile operator.

    ``regions`` maps each region to its provinces; ``operators`` maps each mobile operator to its phone prefixes.
    """
    return profiles.derive_profile_columns(
        Warehouse(spark, data_dir).customers, as_of, regions, operators
    )


def customer_lending_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Publish one row per customer with an offer: latest offer, applications, loans, utilisation and arrears."""
    warehouse = Warehouse(spark, data_dir)
    summary = lending.build_lending_summary(
        warehouse.offers, warehouse.app_events, warehouse.loans, as_of
    )
    return TableStore(spark, output).publish("customer_lending_summary", summary)
