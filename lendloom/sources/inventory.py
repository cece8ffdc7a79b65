"""Incremental change detection for raw tables by date, scanning only newly arrived files.

The inventory is a stored table with one row per file and date, holding a checksum of the matching rows. Checksums
are additive, so a date's total does not depend on how its rows are distributed across files: compacting or reloading
a table has no effect, while a late-arriving, updated or deleted row changes only the checksum of its own date.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from lendloom.operators.checks import row_hash
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import union_all
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse, source_file

# Selects the rows and columns of a raw table that a job depends on, with the date as the first column.
# It may filter and project, but must not shuffle.
Extract = Callable[[DataFrame], DataFrame]


class FileInventory:
    """Row counts and checksums per file and date for raw tables. Instantiation refreshes the stored table ``name``.

    Set ``rebuild`` to rescan all files after one of the ``extracts`` has changed.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        warehouse: Warehouse,
        extracts: Mapping[str, Extract],
        rebuild: bool = False,
    ):
        self._warehouse = warehouse
        self._extracts = extracts
        fingerprints = {table: warehouse.fingerprint(table) for table in extracts}
        version = None if rebuild else store.current(name)
        inventory_df = store.read_version(version) if version else None
        if version is None or version.notes["inputs"] != fingerprints:
            inventory_df = store.publish(
                name, self._updated(inventory_df), notes={"inputs": fingerprints}
            )
        modified_micros = unix_micros("file.modified")
        daily_totals_df = (
            inventory_df.filter(col("rows") > 0)
            .groupBy("table", "day")
            .agg(
                concat_ws(":", F.sum("rows"), F.sum("checksum")).alias("digest"),
                F.min(modified_micros).alias("oldest"),
                F.max(modified_micros).alias("newest"),
            )
        )
        # Safe to collect: only one row per table and calendar day.
        self._dates: dict[str, dict[date | None, Row]] = {
            table: {} for table in extracts
        }
        for row in daily_totals_df.collect():
            self._dates[row.table][row.day] = row

    def digests(self, table: str) -> dict[date | None, str]:
        """Return a content digest for each date that has rows. Rows with a null date are keyed by ``None``."""
        return {day: entry.digest for day, entry in self._dates[table].items()}

    def raw_rows(self, table: str, days: Iterable[date | None]) -> DataFrame:
        """Read the raw table, pruned to the modification time range of the files containing any of ``days``."""
        entries = [self._dates[table][day] for day in days if day in self._dates[table]]
        min_modified = min((entry.oldest for entry in entries), default=None)
        max_modified = max((entry.newest for entry in entries), default=None)
        return self._warehouse.table(table).filter(
            _modified_between(min_modified, max_modified)
        )

    def _updated(self, existing_df: DataFrame | None) -> DataFrame:
        files_df = union_all(map(self._warehouse.files, self._extracts))
        if existing_df is None:
            return self._entries(files_df, lit(True))
        new_files_df = materialise(
            files_df.subtract(existing_df.select("file").distinct())
        )
        modified_micros = unix_micros("file.modified")
        file_filter = _modified_between(
            *new_files_df.agg(F.min(modified_micros), F.max(modified_micros)).first()
        )
        return lookup_join(existing_df, files_df, ["file"], "left_semi").unionByName(
            self._entries(new_files_df, file_filter)
        )

    def _entries(self, files_df: DataFrame, file_filter: Column) -> DataFrame:
        """Build one checksum row per file and date, plus one row per file so that empty files are also tracked."""

        def hash_rows(table: str) -> DataFrame:
            df = self._extracts[table](self._warehouse.table(table).filter(file_filter))
            columns = [
                source_file(),
                lit(table),
                col(df.columns[0]),
                row_hash(df).cast("decimal(20,0)"),
            ]
            return df.select(columns).toDF("file", "table", "day", "hash")

        checksums_df = (
            union_all(map(hash_rows, self._extracts))
            .groupBy("file", "table", "day")
            .agg(count("*").alias("rows"), F.sum("hash").alias("checksum"))
        )
        return union_all(
            [files_df, lookup_join(checksums_df, files_df, ["file"], "left_semi")]
        )


def _modified_between(start_micros: int | None, end_micros: int | None) -> Column:
    """Build a file modification time predicate. Spark pushes it down to the file listing and skips other files."""
    bounds = [
        timestamp_micros(lit(micros).cast("long"))
        for micros in (start_micros, end_micros)
    ]
    return col("_metadata.file_modification_time").between(*bounds)
