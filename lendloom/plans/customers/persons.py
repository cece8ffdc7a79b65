"""Identity resolution: link customer records to persons by national ID, name or transitively shared identifiers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    datediff,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lendloom.functions.labels import first_match
from lendloom.functions.measures import mean, sum_money, percent, safe_divide, share_pct
from lendloom.functions.text import is_mobile_number, normalise_name
from lendloom.operators.components import connected_components, build_star_edges
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.plans.customers.systems import (
    APP,
    LENDING_SYSTEM,
    PLACEHOLDER_ID,
    is_active,
    filter_by_system,
    filter_by_date,
)

RECORD_COLUMNS = ["customer_id", "customer_source", "customer_start_date"]
PATH_SEPARATOR = " > "


def _filter_identified_customers(
    customers: DataFrame, snapshot_date: date
) -> DataFrame:
    return filter_by_date(customers, snapshot_date).filter(
        is_active() & (col("id_number") != PLACEHOLDER_ID)
    )


def _select_registry_records(customers: DataFrame, as_of: date) -> DataFrame:
    active_customers = filter_by_date(customers, as_of).filter(
        is_active() & col("id_number").isNotNull()
    )
    return active_customers.withColumnRenamed("id_number", "master_key")


def _relationship_aggregates() -> list[Column]:
    return [
        F.min("customer_start_date").alias("first_relationship_date"),
        size(collect_set("customer_source")).cast("bigint").alias("platform_count"),
        sum_money("total_balance").alias("total_relationship_balance"),
    ]


def build_master_registry(customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per national ID, with its active records collected into an array.

    The array is a single value that grows with the ID's record count. For skewed data where one ID,
    such as the placeholder, has millions of records, use ``build_registry_records``.
    """
    records_array = sort_array(collect_list(struct(*RECORD_COLUMNS))).alias(
        "customer_records"
    )
    return (
        _select_registry_records(customers, as_of)
        .groupBy("master_key")
        .agg(records_array, *_relationship_aggregates())
    )


def build_registry_records(customers: DataFrame, as_of: date) -> DataFrame:
    """Return the registry with one row per record instead of an array, so an ID can have any number of records."""
    records = _select_registry_records(customers, as_of)
    totals = records.groupBy("master_key").agg(*_relationship_aggregates())
    return lookup_join(
        records.select("master_key", *RECORD_COLUMNS), totals, ["master_key"], "inner"
    )


def summarize_platform_paths(customers: DataFrame, snapshot_date: date) -> DataFrame:
    """Summarise persons by the order in which they joined the core systems.

    Records are pre-aggregated by start date and system, so each person's collected steps are bounded
    by the number of distinct date and system pairs.
    """
    start_date_col = "customer_start_date"
    steps = sort_array(
        collect_list(struct(start_date_col, "customer_source", "records"))
    )
    sources = flatten(
        transform(
            steps, lambda step: array_repeat(step["customer_source"], step["records"])
        )
    )
    total_persons = (
        _filter_identified_customers(customers, snapshot_date)
        .agg(count_distinct("id_number"))
        .scalar()
    )
    return (
        _filter_identified_customers(customers, snapshot_date)
        .groupBy("id_number", start_date_col, "customer_source")
        .agg(
            count("*").cast("int").alias("records"),
            F.sum("total_balance").alias("balance"),
        )
        .groupBy("id_number")
        .agg(
            array_join(sources, PATH_SEPARATOR).alias("path"),
            size(collect_set("customer_source")).cast("bigint").alias("platform_count"),
            sum_money("balance").alias("balance"),
            datediff(F.max(start_date_col), F.min(start_date_col)).alias(
                "journey_days"
            ),
        )
        .groupBy("path", "platform_count")
        .agg(
            count("*").alias("persons"),
            percent(count("*"), total_persons).alias("share_pct"),
            mean("balance").alias("avg_relationship_value"),
            avg("journey_days").alias("avg_journey_days"),
        )
    )


def count_persons_by_platform_count(
    customers: DataFrame, snapshot_date: date
) -> DataFrame:
    """Count persons and their customer records by the number of core systems they appear in."""
    return (
        _filter_identified_customers(customers, snapshot_date)
        .groupBy("id_number")
        .agg(
            count_distinct("customer_source").alias("platform_count"),
            count("*").alias("records"),
        )
        .groupBy("platform_count")
        .agg(count("*").alias("persons"), F.sum("records").alias("customer_records"))
        .withColumn("records_per_person", safe_divide("customer_records", "persons"))
        .withColumn("share_pct", share_pct("persons"))
    )


def count_name_matches(customers: DataFrame, snapshot_date: date) -> DataFrame:
    """Count the app records that match each lending record by name, by national ID and by both.

    App records are pre-aggregated by join key to avoid a many-to-many join on common names.
    """
    normalised = filter_by_date(customers, snapshot_date).withColumn(
        "name", normalise_name("full_name")
    )
    join_keys = {
        "name_matches": ["name"],
        "id_matches": ["id_number"],
        "both_matches": ["name", "id_number"],
    }
    audit = filter_by_system(normalised, LENDING_SYSTEM)
    for count_col, keys in join_keys.items():
        audit = lookup_join(
            audit,
            filter_by_system(normalised, APP)
            .groupBy(*keys)
            .agg(count("*").alias(count_col)),
            keys,
        )
    name_matches = col("name_matches")
    verdict_rules = {
        "no_name_match": name_matches == 0,
        "ambiguous": name_matches > 1,
        "confirmed": col("both_matches") == 1,
    }
    match_counts = audit.select("customer_id", *join_keys).fillna(0)
    return match_counts.withColumn("verdict", first_match(verdict_rules, "unconfirmed"))


def find_linked_groups(customers: DataFrame) -> DataFrame:
    """Group customer IDs into connected components linked by shared national IDs or phone numbers."""
    identities = materialise(
        customers.select("customer_id", "id_number", "phone_number").distinct()
    )
    tokens = array(
        when(col("id_number").rlike("[^0]"), concat(lit("id:"), "id_number")),
        when(is_mobile_number("phone_number"), concat(lit("phone:"), "phone_number")),
    )
    nodes = identities.withColumnRenamed("customer_id", "node")
    components = connected_components(
        build_star_edges(nodes.select("node", explode(tokens).alias("token")).dropna())
    )
    return (
        nodes.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("customer_id"),
            coalesce("component", "node").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
