"""Loan application reports, built from app events that store their details in a key-value array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnan,
    when,
)

from lendloom.functions.dates import as_date, format_year_month, month_start
from lendloom.functions.measures import any_row_matches, percent, rounded_percent
from lendloom.functions.properties import get_string_property, get_value_type

ACTIVATED = "ACTIVATED"
APPROVED_STATUSES = (ACTIVATED, "Approve")

TYPE_COUNTERS = {
    "bool": "bools",
    "int": "ints",
    "float": "floats",
    "string": "strings",
    "empty": "empties",
}


def extract_application_events(events: DataFrame) -> DataFrame:
    """Return one row per application status change."""
    property_keys = ["application_id", "partner_id", "product_code", "status"]
    properties = [
        get_string_property("event_props", key).alias(key) for key in property_keys
    ]
    return events.filter(col("event_name") == "loan_application").select(
        "customer_id", "event_time", *properties
    )


def build_approval_report(events: DataFrame) -> DataFrame:
    """Count distinct applications, and those that were ever approved, per partner and product."""
    return (
        extract_application_events(events)
        .filter(col("application_id").isNotNull())
        .groupBy("partner_id", "product_code", "application_id")
        .agg(
            any_row_matches(col("status").isin(*APPROVED_STATUSES)).alias(
                "is_approved"
            ),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .groupBy("partner_id", "product_code")
        .agg(
            count("*").alias("applications"),
            count_if("is_approved").alias("approved"),
            percent(count_if("is_approved"), count("*")).alias("approval_rate_pct"),
            as_date(F.min("first_time")).alias("first_date"),
            as_date(F.max("last_time")).alias("last_date"),
        )
    )


def build_application_funnel(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Count the customers who received an offer each month, and how many later applied and were approved.

    A customer has an event after an offer if and only if their latest event is after it, so events can be
    aggregated to one row per customer before the join.
    """
    first_offers = (
        offers.dropna(subset=["customer_id", "created_at"])
        .groupBy("customer_id", month_start("created_at").alias("month"))
        .agg(F.min("created_at").alias("offered_at"))
    )
    latest_applications = (
        extract_application_events(events)
        .groupBy("customer_id")
        .agg(
            F.max("event_time").alias("applied_at"),
            F.max(when(col("status") == ACTIVATED, col("event_time"))).alias(
                "approved_at"
            ),
        )
    )
    return (
        first_offers.join(latest_applications, "customer_id", "left")
        .groupBy(format_year_month("month").alias("offer_month"))
        .agg(
            count("*").alias("customers_offered"),
            count_if(col("applied_at") >= col("offered_at")).alias("customers_applied"),
            count_if(col("approved_at") >= col("offered_at")).alias(
                "customers_approved"
            ),
        )
        .withColumn(
            "application_rate_pct",
            rounded_percent("customers_applied", "customers_offered"),
        )
        .withColumn(
            "approval_rate_pct",
            rounded_percent("customers_approved", "customers_applied"),
        )
    )


def profile_event_properties(events: DataFrame) -> DataFrame:
    """Profile value types, numeric range and string cardinality per event name and property key."""
    value = col("entry.value")
    value_type = col("kind")
    float_value = value["float_value"]
    numeric_value = when(value_type == "int", value["int_value"]).when(
        (value_type == "float") & ~isnan(float_value), float_value
    )
    return (
        events.select("event_name", explode("event_props").alias("entry"))
        .filter(col("entry").isNotNull())
        .withColumn("kind", get_value_type(value))
        .groupBy("event_name", col("entry.key").alias("property_key"))
        .agg(
            count("*").alias("entries"),
            *[
                count_if(value_type == type_name).alias(count_column)
                for type_name, count_column in TYPE_COUNTERS.items()
            ],
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            count_distinct(when(value_type == "string", value["string_value"])).alias(
                "distinct_strings"
            ),
        )
    )
