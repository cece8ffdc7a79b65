"""DDL helpers for registering Parquet files as external Spark tables. Dropping such a table keeps its files."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendloom.sources.files import Folder


class BucketSpec(NamedTuple):
    """A table layout of ``count`` buckets, hash-partitioned and sorted by ``keys``.

    A join on all bucket keys avoids shuffling the bucketed table and shuffles only the other side.
    """

    count: int
    keys: Sequence[str]

    def write(self, rows: DataFrame, path: str) -> None:
        spark = rows.sparkSession
        writer = (
            rows.repartition(self.count, *self.keys)
            .write.bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=Folder(spark, path).absolute_path
            )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} {layout_clause(schema, buckets=self)} {location_clause(spark, path)}"
            )
            return spark.table(table_name)


def layout_clause(
    schema: StructType,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> str:
    clause = f"({schema.toNullable().toDDL()}) USING parquet"
    if partition_by:
        clause += f" PARTITIONED BY ({', '.join(partition_by)})"
    if buckets:
        keys = ", ".join(buckets.keys)
        clause += (
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets.count} BUCKETS"
        )
    return clause


def location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {string_literal(Folder(spark, path).absolute_path)}"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables, but the entry is not needed once the table is resolved.
    """
    table_name = f"lendloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
