"""Readers for the raw tables of the lending warehouse, applying their declared schemas."""

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    regexp_extract,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from lendloom.session import apply_runtime_settings
from lendloom.sources.files import Folder
from lendloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


def source_file() -> Column:
    """Return a struct of each row's source file metadata. The value changes when the file is rewritten."""
    metadata_fields = {
        "path": "file_path",
        "size": "file_size",
        "modified": "file_modification_time",
    }
    return struct(
        *[
            col(f"_metadata.{field}").alias(name)
            for name, field in metadata_fields.items()
        ]
    )


def _table_property(name: str) -> property:
    return property(lambda warehouse: warehouse.table(name), doc=f"The {name} table.")


class Warehouse:
    """Reader for the raw tables under ``root``, which is a directory or ``catalog:<namespace>``.

    A directory contains one ``<table>.parquet`` per table, either a file or an optionally partitioned directory.
    Catalog tables are resolved by name and can use any format. With ``track_inputs``, each table is fingerprinted
    just before its first read, so ``inputs`` records what a job has read and never includes files that arrived later.
    """

    customers = _table_property("customer_snapshots")
    offers = _table_property("offer_snapshots")
    whitelists = _table_property("whitelist_history")
    score_feeds = _table_property("propensity_feeds")
    risk_scores = _table_property("risk_scores")
    facilities = _table_property("facility_snapshots")
    loans = _table_property("loan_snapshots")
    calls = _table_property("collection_calls")
    notifications = _table_property("notifications")
    app_events = _table_property("app_events")
    balances = _table_property("account_balances")
    transactions = _table_property("bank_transactions")

    def __init__(self, spark: SparkSession, root: str, *, track_inputs: bool = False):
        apply_runtime_settings(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.namespace = (
            self.root.removeprefix(CATALOG_PREFIX)
            if self.root.startswith(CATALOG_PREFIX)
            else None
        )
        self.inputs: dict[str, str] = {}
        self._track_inputs = track_inputs

    def table(self, name: str) -> DataFrame:
        if self._track_inputs:
            self.fingerprint(name)
        if self.namespace:
            return _cast_to_schema(self._named(name), name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def files(self, name: str) -> DataFrame:
        """List a table's files as a ``file`` column of ``source_file`` structs, without reading their contents."""
        paths = (
            [*map(unquote, self._named(name).inputFiles())]
            if self.namespace
            else f"{self.root}/{name}.parquet"
        )
        return (
            self.spark.read.format("binaryFile")
            .load(paths)
            .select(source_file().alias("file"))
        )

    def fingerprint(self, name: str) -> str:
        """Return a digest of a table's file metadata, cached on first use. Any new or rewritten file changes it.

        A table without files, such as a database table, gets a random digest because changes cannot be detected.
        """
        if name not in self.inputs:
            file_count, digest = (
                self.files(name)
                .agg(count("*"), F.hex(bit_xor(xxhash64("file"))))
                .first()
            )
            self.inputs[name] = f"{file_count}:{digest or uuid.uuid4().hex}"
        return self.inputs[name]

    def changed_since(self, previous_inputs: Mapping[str, str]) -> list[str]:
        """Return the tables whose fingerprints differ from those recorded by an earlier job."""
        return [
            name
            for name, fingerprint in previous_inputs.items()
            if self.fingerprint(name) != fingerprint
        ]

    def dated_copies(self, name: str) -> DataFrame:
        """Read all ``<table>_yyyyMMdd.parquet`` files in one scan, parsing ``base_date`` from each path."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.root}/{name}_{'[0-9]' * 8}.parquet"
        )
        date_suffix = regexp_extract(
            "_metadata.file_path", rf"/{name}_([0-9]{{8}})\.parquet", 1
        )
        return df.withColumn("base_date", to_date(date_suffix, "yyyyMMdd"))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up files as they arrive."""
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self.namespace:
            return _cast_to_schema(reader.table(f"{self.namespace}.{name}"), name)
        relative_path = f"{name}.parquet"
        if Folder(self.spark, self.root).is_file(relative_path):
            # The file stream source requires a directory or glob, so wrap a single file name in a glob.
            relative_path = f"{{{relative_path}}}"
        return reader.schema(SCHEMAS[name]).parquet(f"{self.root}/{relative_path}")

    def _named(self, name: str) -> DataFrame:
        # Spark caches a catalog table's file listing, so refresh it to pick up files added by other writers.
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        return self.spark.table(f"{self.namespace}.{name}")


def _cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(
        [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[table_name])
        ]
    )
