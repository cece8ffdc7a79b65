"""Data quality jobs for the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE
from lendloom.operators.reshape import union_all
from lendloom.plans.quality import audit
from lendloom.sources.schemas import SCHEMAS
from lendloom.sources.warehouse import Warehouse


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return {name: warehouse.table(name) for name in SCHEMAS}


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw table has unique primary keys, exact duplicates or conflicting rows."""
    tables = _tables(spark, data_dir)
    return union_all(
        audit.audit_primary_key(tables[name], name, key)
        for name, key in audit.PRIMARY_KEYS.items()
    )


def warehouse_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table whose foreign key matches no customer, facility or loan in the warehouse."""
    return audit.compute_foreign_key_coverage(_tables(spark, data_dir))


def warehouse_snapshot_calendar(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Report the row count of every snapshot, showing missing month-ends and drops or spikes in volume."""
    return audit.build_snapshot_calendar(_tables(spark, data_dir), as_of)
