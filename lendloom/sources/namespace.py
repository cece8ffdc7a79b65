"""Catalog registration of stored tables, so dashboards and SQL users can query by name instead of version path.

The store remains the source of truth for the current version. The catalog only points to its directories, so a table
or partition is swapped by changing its location, readers never see a partial write, and the catalog can be rebuilt.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendloom.sources.definitions import layout_clause, location_clause, string_literal
from lendloom.sources.files import Folder, create_scratch_folder
from lendloom.sources.store import NULL_PARTITION, TableStore, Version

# Table property keys: the backing table directory, a hash of the layout DDL, and the last fully synced version.
FOLDER = "lendloom.folder"
LAYOUT = "lendloom.layout"
WRITE = "lendloom.write"


class Namespace:
    """A Spark catalog namespace, created if it does not exist, and its backing ``store``.

    The store is located at ``output``, defaulting to the namespace location. For a new or unnamed namespace
    without ``output``, the tables are temporary and are deleted when the application exits.
    """

    def __init__(
        self, spark: SparkSession, name: str | None = None, output: str | None = None
    ):
        self.spark = spark
        self.name = name or f"lendloom_{uuid.uuid4().hex}"
        if not spark.catalog.databaseExists(self.name):
            spark.sql(
                f"CREATE NAMESPACE {self.name} {location_clause(spark, output or create_scratch_folder(spark))}"
            )
        self.store = TableStore(
            spark, output or spark.catalog.getDatabase(self.name).locationUri
        )

    def expose_all(self) -> None:
        for table in self.store.tables():
            self.expose(table)

    def expose(self, table: str) -> DataFrame:
        """Sync ``<namespace>.<table>`` to the table's current version and return the catalog table.

        Only changed partitions are updated. If interrupted, each partition has either its old or its new data, and
        the next call completes the sync. An existing table that points elsewhere raises an error and is not modified.
        """
        full_name = f"{self.name}.{table}"
        version = self.store.current(table)
        if version is None:
            raise FileNotFoundError(f"No table {table} under {self.store.folder.path}")
        synced_version_id = self._define(full_name, version)
        version_id = version.path.rpartition("/")[2]
        if synced_version_id != version_id:
            if version.notes["partition_by"]:
                self._point_partitions(full_name, version, synced_version_id)
            else:
                self.spark.sql(
                    f"ALTER TABLE {full_name} SET {location_clause(self.spark, version.path)}"
                )
            self.spark.sql(
                f"ALTER TABLE {full_name} SET {_properties_clause({WRITE: version_id})}"
            )
        return self.spark.table(full_name)

    def _define(self, name: str, version: Version) -> str:
        """Ensure the catalog table has the version's schema and layout. Return the last synced version ID, if any."""
        layout = layout_clause(
            version.schema, version.notes["partition_by"], version.buckets
        )
        expected_props = {
            FOLDER: Folder(self.spark, version.table_folder).absolute_path,
            LAYOUT: hashlib.sha256(layout.encode()).hexdigest(),
        }
        if self.spark.catalog.tableExists(name):
            actual_props = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if actual_props.get(FOLDER) != expected_props[FOLDER]:
                raise ValueError(
                    f"{name} exists and does not point to {version.table_folder}"
                )
            if actual_props[LAYOUT] == expected_props[LAYOUT]:
                return actual_props.get(WRITE, "")
            self.spark.sql(f"DROP TABLE {name}")
        location = (
            version.table_folder if version.notes["partition_by"] else version.path
        )
        self.spark.sql(
            f"CREATE TABLE {name} {layout} {location_clause(self.spark, location)} {_properties_clause(expected_props)}"
        )
        return ""

    def _point_partitions(
        self, name: str, version: Version, synced_version_id: str
    ) -> None:
        catalog_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        version_ids = version.notes["partitions"]
        paths = version.partitions
        if new_partitions := sorted(paths.keys() - catalog_partitions):
            clauses = [
                f"{_partition_clause(part)} {location_clause(self.spark, paths[part])}"
                for part in new_partitions
            ]
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")
        for part in sorted(catalog_partitions):
            if part not in paths:
                self.spark.sql(f"ALTER TABLE {name} DROP {_partition_clause(part)}")
            elif version_ids[part] > synced_version_id:
                location = location_clause(self.spark, paths[part])
                self.spark.sql(
                    f"ALTER TABLE {name} {_partition_clause(part)} SET {location}"
                )


def _partition_clause(partition: str) -> str:
    column, _, value = partition.partition("=")
    return f"PARTITION ({column} = {'null' if value == NULL_PARTITION else string_literal(value)})"


def _properties_clause(properties: dict[str, str]) -> str:
    pairs = [
        f"{string_literal(key)} = {string_literal(value)}"
        for key, value in properties.items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})"
