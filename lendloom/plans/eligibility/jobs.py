"""Jobs that build and analyze the eligible-offer panel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators.checks import require_unique
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY
from lendloom.plans.eligibility import bridge, features, panel, performance
from lendloom.plans.eligibility.panel import BATCH_REPAIRS, PANEL_KEY, BatchRepair
from lendloom.plans.marts import BRIDGE, DATE_PARTITION_COLUMNS, PANEL, Marts
from lendloom.plans.offers.rules import TakeupWindow
from lendloom.session import get_shuffle_partitions
from lendloom.sources.definitions import BucketSpec
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def _build_offer_trace(tables: Marts) -> DataFrame:
    return panel.trace_agreed_offers(tables.warehouse.offers, tables.person_link())


def person_latest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest direct-lending facility for every snapshot date."""
    warehouse = Warehouse(spark, data_dir)
    return bridge.get_latest_facilities(warehouse.facilities, warehouse.customers)


def person_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish a bridge table of customer records with their profile and the person's latest facility.

    The table is bucketed and sorted by customer and date. That key is unique, so the buckets are not skewed. Jobs
    that read from this ``output`` can join offers to it without shuffling or sorting the customer side, provided
    their shuffle partition count does not exceed ``buckets``, which defaults to this session's count.
    """
    tables = Marts(spark, data_dir, output=output)
    bridge_df = bridge.build_customer_bridge(
        tables.warehouse.customers, tables.warehouse.facilities
    )
    return tables.publish(
        BRIDGE,
        bridge_df,
        {},
        buckets=BucketSpec(buckets or get_shuffle_partitions(spark), CUSTOMER_DATE_KEY),
    )


def eligible_offer_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    repairs: Sequence[BatchRepair] = BATCH_REPAIRS,
    window: TakeupWindow = TakeupWindow.INCLUSIVE,
) -> DataFrame:
    """Publish the monthly panel of eligible offers with take-up labels, after checking that its key is unique."""
    tables = Marts(spark, data_dir, output, output=output)
    panel_options = {"repairs": repairs, "window": window}
    return tables.publish(
        PANEL,
        panel.build_eligible_offers(
            tables.warehouse.offers, tables.person_link(), **panel_options
        ),
        panel_options,
        partition_by=DATE_PARTITION_COLUMNS,
        check=lambda df: require_unique(df, PANEL_KEY),
    )


def propensity_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish the take-up model's training set: new offers in the given months, with labels and lagged features."""
    tables = Marts(spark, data_dir, marts)
    warehouse = tables.warehouse
    training_set = features.build_training_set(
        tables.panel(),
        tables.customers(),
        warehouse.balances,
        warehouse.transactions,
        months,
    )
    return TableStore(spark, output).publish("propensity_training_set", training_set)


def offer_history_features(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Build carry-over model features from each customer's offer history: sequence, fatigue and score trend."""
    tables = Marts(spark, data_dir, marts)
    return features.build_offer_history(tables.panel(), tables.scores())


def offer_cohort_performance(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Report monthly offers, take-ups and days to take-up for new and carried-over offers."""
    return performance.summarize_cohort_performance(
        Marts(spark, data_dir, marts).panel()
    )


def balance_band_takeup(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Report take-up rates by the customer's balance tier and risk status in the previous month."""
    tables = Marts(spark, data_dir, marts)
    return performance.summarize_takeup_by_balance(tables.panel(), tables.customers())


def carry_over_score_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    iteration: str = "iter5",
) -> DataFrame:
    """Report whether a new offer's score still predicts take-up after the offer is carried over."""
    tables = Marts(spark, data_dir, marts)
    return performance.summarize_carry_over_by_first_score(
        tables.panel(), tables.scores(), iteration
    )


def offer_facility_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Match agreed offers to facilities under three take-up definitions, and publish the trace and its totals."""
    store = TableStore(spark, output)
    trace = store.publish(
        "offer_facility_trace", _build_offer_trace(Marts(spark, data_dir, marts))
    )
    store.publish("offer_facility_totals", panel.summarize_trace(trace))
    return trace


def offer_facility_totals(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Count agreed, disbursed and taken-up offers per date to compare the take-up definitions."""
    return panel.summarize_trace(_build_offer_trace(Marts(spark, data_dir, marts)))
