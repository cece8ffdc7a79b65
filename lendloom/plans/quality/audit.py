"""Primary key, foreign key and snapshot completeness checks for the raw tables."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
)

from lendloom.functions.dates import is_month_end, month_end
from lendloom.functions.labels import first_match
from lendloom.functions.measures import percent, total
from lendloom.operators.checks import row_hash
from lendloom.operators.reshape import fill_missing_dates, create_literal_df, union_all


class ForeignKey(NamedTuple):
    table: str
    column: str
    target: str


# Primary key columns of the tables that have one. For snapshot tables, the date column comes first.
PRIMARY_KEYS = {
    "customer_snapshots": ("business_date", "customer_id"),
    "offer_snapshots": ("business_date", "loan_offer_id"),
    "facility_snapshots": ("business_date", "facility_reference"),
    "loan_snapshots": ("business_date", "deal_reference"),
    "account_balances": ("full_date", "source_table", "account_number"),
    "notifications": ("notification_id",),
    "bank_transactions": ("transaction_id",),
}
SNAPSHOT_DATE_COLUMNS = {
    table: key[0] for table, key in PRIMARY_KEYS.items() if len(key) > 1
}

# The join keys used by the jobs. Each column references the last primary key column of its target table.
FOREIGN_KEYS = (
    ForeignKey("offer_snapshots", "customer_id", "customer_snapshots"),
    ForeignKey("whitelist_history", "customer_id", "customer_snapshots"),
    ForeignKey("risk_scores", "customer_id", "customer_snapshots"),
    ForeignKey("facility_snapshots", "cif", "customer_snapshots"),
    ForeignKey("loan_snapshots", "lfs_customer_id", "customer_snapshots"),
    ForeignKey("notifications", "customer_id", "customer_snapshots"),
    ForeignKey("app_events", "customer_id", "customer_snapshots"),
    ForeignKey("account_balances", "customer_id", "customer_snapshots"),
    ForeignKey("bank_transactions", "customer_id", "customer_snapshots"),
    ForeignKey("loan_snapshots", "facility_reference", "facility_snapshots"),
    ForeignKey("collection_calls", "card_no", "loan_snapshots"),
)


def audit_primary_key(df: DataFrame, table: str, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row primary key audit. Exact duplicates are tolerated; null keys and conflicting rows fail."""
    has_null_key = array_contains(array(*map(isnull, key_cols)), True)
    verdict_conditions = {
        "failed": col("null_key_rows") + col("conflicting_keys") > 0,
        "repeats": col("total_rows") > col("distinct_keys"),
    }
    return (
        df.select(*key_cols, row_hash(df).alias("content"))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("differ"),
        )
        .agg(
            lit(table).alias("table_name"),
            total("copies").alias("total_rows"),
            count("*").alias("distinct_keys"),
            total("copies", has_null_key).alias("null_key_rows"),
            count_if("differ").alias("conflicting_keys"),
        )
        .withColumn("verdict", first_match(verdict_conditions, "unique"))
    )


def compute_foreign_key_coverage(
    tables: dict[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the rows that an inner join would drop because the key is null or orphaned."""

    def count_by_id(table: str, column: str, **labels: str) -> DataFrame:
        id_counts = (
            tables[table].groupBy(col(column).alias("id")).agg(count("*").alias("rows"))
        )
        return id_counts.withColumns(
            {name: lit(label) for name, label in labels.items()}
        )

    child_ids = union_all(
        count_by_id(table, column, table_name=table, column_name=column, target=target)
        for table, column, target in foreign_keys
    )
    parent_ids = union_all(
        count_by_id(target, PRIMARY_KEYS[target][-1], target=target)
        for target in sorted({fk.target for fk in foreign_keys})
    )
    is_orphan = col("id").isNotNull() & col("known").isNull()
    return (
        child_ids.join(
            parent_ids.withColumnRenamed("rows", "known"), ["id", "target"], "left"
        )
        .groupBy("table_name", "column_name", "target")
        .agg(
            F.sum("rows").alias("total_rows"),
            total("rows", col("id").isNull()).alias("null_rows"),
            total("rows", is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
            percent(total("rows", col("known").isNotNull()), F.sum("rows")).alias(
                "coverage_pct"
            ),
        )
    )


def build_snapshot_calendar(tables: dict[str, DataFrame], as_of: date) -> DataFrame:
    """Return the row count and its growth for each snapshot table and date.

    Missing month-ends between a table's first date and ``as_of`` are reported with 0 rows. An empty table is
    reported with 0 rows for the latest month-end.
    """
    snapshot_dates = union_all(
        tables[table].select(
            lit(table).alias("table_name"), col(column).alias("snapshot_date")
        )
        for table, column in SNAPSHOT_DATE_COLUMNS.items()
    )
    latest_month_end = as_of if as_of == month_end(as_of) else month_end(as_of, -1)
    expected_snapshots = [
        {"table_name": table, "snapshot_date": latest_month_end}
        for table in SNAPSHOT_DATE_COLUMNS
    ]
    snapshot_counts = (
        union_all(
            [
                snapshot_dates.withColumn("rows", lit(1)),
                create_literal_df(snapshot_dates.sparkSession, expected_snapshots),
            ]
        )
        .groupBy("table_name", "snapshot_date")
        .agg(F.sum("rows").alias("row_count"))
    )
    row_count = col("row_count")
    previous_count = lag(row_count).over(
        Window.partitionBy("table_name").orderBy("snapshot_date")
    )
    return (
        fill_missing_dates(snapshot_counts, "snapshot_date", within=["table_name"])
        .filter(row_count.isNotNull() | is_month_end("snapshot_date"))
        .fillna(0)
        .withColumn("growth_pct", percent(row_count - previous_count, previous_count))
    )
