"""Helpers for building small raw tables in tests. Rows are dicts or tuples; columns omitted from a dict are null."""

from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendloom.sources.namespace import Namespace
from lendloom.sources.schemas import SCHEMAS


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _coerce_value(value, data_type: pa.DataType):
    """Coerce a value to its column type, so tests can use ISO strings for dates and timestamps and numbers for decimals."""
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def _to_arrow_table(ddl: str, rows) -> pa.Table:
    schema = _arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    typed_records = [
        {
            name: _coerce_value(value, schema.field(name).type)
            for name, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame, where ``schema`` is either a raw table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS.get(schema, schema), rows))


def raw_rows(
    spark: SparkSession, table: str, columns: str, rows, **defaults
) -> DataFrame:
    """Create a raw table DataFrame from tuples for the space-separated ``columns``, with ``defaults`` for other columns."""
    return make_df(
        spark,
        table,
        [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def append_to_warehouse(warehouse_dir: Path, **tables) -> str:
    """Append one Parquet file to each given table in ``warehouse_dir``; other missing tables are created empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = warehouse_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_number = len(list(table_dir.iterdir()))
            # Write to a hidden file and rename it so that a running stream never reads a partial file.
            pq.write_table(
                _to_arrow_table(ddl, tables.get(name, [])), table_dir / ".landing"
            )
            (table_dir / ".landing").rename(
                table_dir / f"part-{part_number:03d}.parquet"
            )
    return str(warehouse_dir)


def register_tables(spark: SparkSession, warehouse_dir: Path | str) -> str:
    """Register the warehouse's tables in a new catalog namespace and return it as a job's ``data_dir``."""
    namespace = Namespace(spark).name
    for name, ddl in SCHEMAS.items():
        spark.sql(
            f"CREATE TABLE {namespace}.{name} ({ddl}) USING parquet LOCATION '{warehouse_dir}/{name}.parquet'"
        )
    return f"catalog:{namespace}"


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as sorted scalars if exactly one is given."""
    sorted_rows = sorted(
        map(tuple, rows.select(*columns or ["*"]).collect()), key=_nulls_first
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]
