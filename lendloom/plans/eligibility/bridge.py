"""Link app customers to their credit facilities. The national ID is the only join key between the two systems."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from lendloom.functions.ordering import nulls_last_key, descending_time_key
from lendloom.operators.joins import lookup_join
from lendloom.plans.customers.systems import (
    APP,
    CUSTOMER_DATE_KEY,
    LENDING_SYSTEM,
    filter_by_system,
)

PERSON_DATE_KEY = ["id_number", "business_date"]
DIRECT_FACILITY = "FDL"

# Columns that jobs look up from the customer snapshot and from the person's latest facility.
PROFILE_COLUMNS = [
    "date_of_birth",
    "gender",
    "occupation",
    "customer_risk_status",
    "total_balance",
    "balance_tier_description",
]
FACILITY_COLUMNS = ["facility_reference", "start_date"]

# Takes a DataFrame unique on ``CUSTOMER_DATE_KEY`` and a ``business_date`` predicate that all its rows satisfy.
# Returns the rows for app customers, enriched with ``id_number`` and ``FACILITY_COLUMNS``.
PersonLink = Callable[[DataFrame, Column], DataFrame]


def get_latest_facilities(facilities: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the most recently opened direct-lending facility and the facility count per person and date."""
    detail_columns = ["facility_reference", "cif", "start_date", "plafond"]
    lending_customers = filter_by_system(customers, LENDING_SYSTEM).select(
        *PERSON_DATE_KEY, col("customer_id").alias("cif")
    )
    newest_first = nulls_last_key(
        descending_time_key("start_date"), "facility_reference"
    )
    return (
        facilities.filter(col("facility_type").contains(DIRECT_FACILITY))
        .select("business_date", *detail_columns)
        .distinct()
        .join(
            lending_customers.filter(col("id_number").isNotNull()),
            ["cif", "business_date"],
        )
        .groupBy(*PERSON_DATE_KEY)
        .agg(
            min_by(struct(*detail_columns), newest_first).alias("latest"),
            count("*").alias("facilities"),
        )
        .select("business_date", "id_number", "latest.*", "facilities")
    )


def build_customer_bridge(customers: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return every customer record with its ``PROFILE_COLUMNS`` and the person's latest facility that day, if any."""
    profiles = customers.select(
        *CUSTOMER_DATE_KEY, "customer_source", "id_number", *PROFILE_COLUMNS
    )
    return lookup_join(
        profiles, get_latest_facilities(facilities, customers), PERSON_DATE_KEY
    )


def link_by_bridge(bridge: DataFrame) -> PersonLink:
    """Return a ``PersonLink`` that joins once to the stored ``build_customer_bridge`` output on its bucketing keys."""

    def link(df: DataFrame, date_filter: Column) -> DataFrame:
        app_customers = filter_by_system(bridge, APP).filter(date_filter)
        return df.join(
            app_customers.select(*CUSTOMER_DATE_KEY, "id_number", *FACILITY_COLUMNS),
            CUSTOMER_DATE_KEY,
        )

    return link


def link_by_national_id(customers: DataFrame, facilities: DataFrame) -> PersonLink:
    """Return a ``PersonLink`` that uses three joins on the raw tables. The final join covers only the input rows."""

    def link(df: DataFrame, date_filter: Column) -> DataFrame:
        snapshots = customers.filter(date_filter)
        with_national_id = df.join(
            filter_by_system(snapshots, APP).select(*CUSTOMER_DATE_KEY, "id_number"),
            CUSTOMER_DATE_KEY,
        )
        latest_facilities = get_latest_facilities(
            facilities.filter(date_filter), snapshots
        )
        return lookup_join(
            with_national_id,
            latest_facilities.select(*PERSON_DATE_KEY, *FACILITY_COLUMNS),
            PERSON_DATE_KEY,
        )

    return link
