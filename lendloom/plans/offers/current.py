"""The current-state offer table, updated incrementally from successive snapshots.

The table is partitioned by the date on which an offer was last seen. Loading a snapshot moves its offers into that
date's partition, so only affected partitions are rewritten and the many historical offers are not shuffled or copied.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, struct

from lendloom.operators.checks import RowCounter
from lendloom.operators.joins import bloom_prefilter
from lendloom.sources.store import TableStore

TABLE = "offer_current"
STATE_COLUMNS = [
    "customer_id",
    "product_code",
    "offer_status",
    "updated_at",
    "expires_at",
    "agreement_agreed_at",
]


def merge_snapshots(
    current_df: DataFrame | None, snapshots: DataFrame, latest_date: date | None
) -> DataFrame:
    """Merge snapshots, keeping each offer's latest state. The merge is idempotent and independent of load order."""
    snapshot_date = col("business_date")
    df = snapshots.select(
        "loan_offer_id",
        *STATE_COLUMNS,
        snapshot_date.alias("first_seen"),
        snapshot_date.alias("last_seen")
    )
    if current_df is not None:
        df = df.unionByName(current_df.drop("is_current"))
    return (
        df.groupBy("loan_offer_id")
        .agg(
            max_by(struct(*STATE_COLUMNS), "last_seen").alias("state"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("loan_offer_id", "state.*", "first_seen", "last_seen")
        .withColumn("is_current", col("last_seen") == lit(latest_date))
    )


def get_loaded_dates(store: TableStore) -> set[date]:
    version = store.current(TABLE)
    return (
        {date.fromisoformat(day) for day in version.notes["dates"]}
        if version
        else set()
    )


def upsert_dates(
    store: TableStore, offers: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Upsert the given snapshot dates. The table and its list of loaded dates are committed atomically."""
    loaded_dates = get_loaded_dates(store) | set(dates)
    latest_date = max(loaded_dates, default=None)
    snapshots = offers.filter(col("business_date").isin(*dates))
    affected_partitions, current_df = set(dates), None
    if store.current(TABLE):
        stored_df = store.read(TABLE)
        affected_partitions |= _find_affected_partitions(stored_df, snapshots) | set(
            sorted(get_loaded_dates(store))[-1:]
        )
        current_df = stored_df.filter(col("last_seen").isin(*affected_partitions))
    row_counter = RowCounter(
        merge_snapshots(current_df, snapshots, latest_date), where=col("is_current")
    )

    def validate_current_row_count(_: DataFrame) -> None:
        expected_ids = (
            offers.filter(col("business_date") == latest_date)
            .select("loan_offer_id")
            .distinct()
        )
        row_counter.require(expected_ids.count(), "The current-state merge")

    return store.publish(
        TABLE,
        row_counter.rows,
        partition_by=["last_seen"],
        only_dates=affected_partitions,
        check=validate_current_row_count if latest_date in dates else None,
        notes={"dates": sorted(day.isoformat() for day in loaded_dates)},
    )


def _find_affected_partitions(stored_df: DataFrame, snapshots: DataFrame) -> set[date]:
    """Return the partitions that contain any offer present in the snapshots."""
    offer_ids = snapshots.select("loan_offer_id").distinct()
    matched_df = bloom_prefilter(stored_df, "loan_offer_id", offer_ids).join(
        offer_ids, "loan_offer_id", "left_semi"
    )
    return set(matched_df.agg(collect_set("last_seen")).first()[0])


def load_missing_dates(
    store: TableStore, offers: DataFrame, dates_per_merge: int
) -> DataFrame:
    """Load the snapshot dates missing from the table, oldest first, committing after each merge."""
    available_dates = offers.agg(collect_set("business_date")).first()[0]
    pending_dates = sorted(set(available_dates) - get_loaded_dates(store))
    for start in range(0, len(pending_dates), dates_per_merge):
        upsert_dates(store, offers, pending_dates[start : start + dates_per_merge])
    return (
        store.read(TABLE) if store.current(TABLE) else upsert_dates(store, offers, [])
    )
