"""Versioned storage for job outputs: tables, CSV exports and models.

Each write goes to a new version directory and is committed by creating a small marker file next to it::

    <output>/<table>/000000002/part-....parquet
    <output>/<table>/000000002.json

Tables are therefore replaced atomically, a failed write or validation leaves the previous version in
place, and a job can read the table it is overwriting. A write may also overwrite only some date partitions; its
marker then references earlier versions for the rest. This module never deletes data: ``superseded`` lists the
paths a retention policy can remove. Concurrent writes to the same table are not supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendloom.sources.definitions import BucketSpec
from lendloom.sources.files import Folder, create_scratch_folder

log = logging.getLogger(__name__)

MARKER_SUFFIX = ".json"

# The directory name value Spark uses for a null partition key.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A table version and the metadata (``notes``) recorded by the job that wrote it."""

    path: str
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.notes["schema"])

    @property
    def buckets(self) -> BucketSpec | None:
        return BucketSpec(*self.notes["buckets"]) if self.notes.get("buckets") else None

    @property
    def table_folder(self) -> str:
        return self.path.rpartition("/")[0]

    @property
    def partitions(self) -> dict[str, str]:
        """The path of each partition, keyed by partition name (``<column>=<value>``)."""
        return {
            name: f"{self.table_folder}/{version_id}/{name}"
            for name, version_id in self.notes.get("partitions", {}).items()
        }


class TableStore:
    """Versioned tables under one output location. Without a location, they are deleted at application exit."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, output or create_scratch_folder(spark))

    def publish(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        only_dates: Collection[date | None] | None = None,
        buckets: BucketSpec | None = None,
        check: Callable[[DataFrame], Mapping[str, Any] | None] | None = None,
        notes: Mapping[str, Any] | None = None,
        changes_only: bool = False,
    ) -> DataFrame:
        """Write a new table version and return the stored data. Partitioning and bucketing are mutually exclusive.

        ``only_dates`` overwrites just those partitions, possibly leaving some empty, and keeps all others.
        ``changes_only`` writes a delta on top of earlier versions instead of replacing them. ``check`` validates
        the table before the commit; it may raise, or return metadata to be merged into ``notes``.
        """
        if buckets and partition_by:
            raise ValueError(f"{name} cannot be both partitioned and bucketed")
        layout = {
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
            "buckets": buckets,
        }
        version = Version(
            self._next_path(name),
            {**(notes or {}), **layout, "changes_only": changes_only},
        )
        if buckets:
            buckets.write(rows, version.path)
        else:
            rows.write.parquet(version.path, partitionBy=list(partition_by) or None)
        if partition_by:
            version.notes["partitions"] = self._partitions_after(
                name, version, only_dates
            )
        stored_df = self.read_version(version)
        if check:
            version.notes.update(check(stored_df) or {})
        self._commit(version)
        return stored_df

    def export_csv(
        self, name: str, rows: DataFrame, *, split_by: str | None = None
    ) -> str:
        """Export an aggregated report as CSV with a header: a single file, or one per ``split_by`` value."""
        if split_by:
            writer = rows.repartition(split_by).write.partitionBy(split_by)
        else:
            writer = rows.repartition(1).write
        return self.save(name, writer.options(header=True, escape='"').csv)

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Save a new version of an artifact, such as a fitted model, using ``write_fn`` and return its path."""
        version = Version(self._next_path(name), {})
        write_fn(version.path)
        self._commit(version)
        return version.path

    def tables(self) -> list[str]:
        """List the tables that can be loaded with ``read``."""
        versions = {
            name: self.current(name)
            for name in self.folder.names_in("")
            if not name.startswith("_")
        }
        return [
            name
            for name, version in versions.items()
            if version and version.notes.get("changes_only") is False
        ]

    def history(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of a table, newest first."""
        for entry in reversed(self.folder.names_in(name)):
            if entry.endswith(MARKER_SUFFIX):
                path = f"{self.folder.path}/{name}/{entry.removesuffix(MARKER_SUFFIX)}"
                yield Version(
                    path, json.loads(self.folder.read_text(f"{name}/{entry}"))
                )

    def current(self, name: str) -> Version | None:
        return next(self.history(name), None)

    def read(self, name: str) -> DataFrame:
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"No table {name} under {self.folder.path}")
        if version.notes.get("changes_only"):
            raise ValueError(f"{name} is a live table; read it through LiveTable")
        return self.read_version(version)

    def read_version(self, version: Version) -> DataFrame:
        schema = version.schema
        partition_paths = version.partitions.values()
        if version.buckets:
            return version.buckets.read(self.spark, schema, version.path)
        reader = self.spark.read.schema(schema)
        if all(path.startswith(version.path) for path in partition_paths):
            df = reader.parquet(version.path)
        else:
            df = reader.options(
                basePath=version.table_folder, ignoreInvalidPartitionPaths=True
            ).parquet(*partition_paths)
        # Spark puts partition columns last, so restore the original column order.
        return df if df.columns == schema.names else df.select(schema.names)

    def in_use(self, name: str) -> list[Version]:
        """Return the table's active versions, newest first: the latest full snapshot and any later deltas."""
        versions = []
        for version in self.history(name):
            versions.append(version)
            if not version.notes.get("changes_only"):
                break
        return versions

    def superseded(self, name: str) -> list[str]:
        """List the directories and markers of earlier writes, committed or failed, that the table no longer needs.

        For a version that still holds active partitions, only its obsolete partitions are listed.
        """
        versions = self.in_use(name)
        oldest_active_path = min((version.path for version in versions), default="")
        active_partitions = {
            partition_path
            for version in versions
            for partition_path in version.partitions.values()
        }
        referenced_version_paths = {
            partition_path.rpartition("/")[0] for partition_path in active_partitions
        }
        obsolete_paths = []
        for entry in self.folder.names_in(name):
            path = f"{self.folder.path}/{name}/{entry}"
            if path in referenced_version_paths:
                obsolete_paths += [
                    f"{path}/{part}"
                    for part in self._partitions_in(path)
                    if f"{path}/{part}" not in active_partitions
                ]
            elif entry[0].isdigit() and path < oldest_active_path:
                obsolete_paths.append(path)
        return obsolete_paths

    def _partitions_after(
        self, name: str, version: Version, only_dates: Collection[date | None] | None
    ) -> dict[str, str]:
        """Map each partition to the ID of the version that will hold its data once ``version`` is committed."""
        written_partitions = dict.fromkeys(
            self._partitions_in(version.path), version.path.rpartition("/")[2]
        )
        if only_dates is None:
            return written_partitions
        target_partitions = {
            f"{version.notes['partition_by'][0]}={day or NULL_PARTITION}"
            for day in only_dates
        }
        if unexpected_partitions := written_partitions.keys() - target_partitions:
            raise ValueError(
                f"Rows for {min(unexpected_partitions)} would replace a partition of {name} that was to stay"
            )
        previous = self.current(name)
        if previous is None:
            return written_partitions
        schema_matches = previous.schema.simpleString() == version.schema.simpleString()
        if (
            not schema_matches
            or previous.notes.get("partition_by") != version.notes["partition_by"]
        ):
            raise ValueError(
                f"{name} is stored with other columns or partitions; replace it whole"
            )
        return {
            part: version_id
            for part, version_id in previous.notes["partitions"].items()
            if part not in target_partitions
        } | written_partitions

    def _partitions_in(self, path: str) -> list[str]:
        return [
            entry
            for entry in self.folder.names_in(self._relative(path))
            if "=" in entry
        ]

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.folder.path}/")

    def _next_path(self, name: str) -> str:
        version_numbers = [
            int(entry) for entry in self.folder.names_in(name) if entry.isdigit()
        ]
        return f"{self.folder.path}/{name}/{max(version_numbers, default=0) + 1:09d}"

    def _commit(self, version: Version) -> None:
        self.folder.create_text(
            self._relative(version.path) + MARKER_SUFFIX, json.dumps(version.notes)
        )
        log.info("Published %s", version.path)
