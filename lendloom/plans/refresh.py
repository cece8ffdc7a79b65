"""Incremental refresh of stored tables by date, without recomputing the full history."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendloom.sources.store import TableStore


def source_digest(source: object) -> str:
    return hashlib.sha256(repr(source).encode()).hexdigest()[:16]


def refresh_changed_dates(
    store: TableStore,
    table: str,
    partition_col: str,
    sources: Mapping[date | None, object],
    build: Callable[[Sequence[date | None]], DataFrame],
    rebuild: bool = False,
) -> DataFrame:
    """Update a date-partitioned table, rewriting only the partitions whose sources have changed.

    ``sources`` maps each date that may have rows to plain values that fingerprint all of its inputs, such as the
    digests of a ``FileInventory``. Their hashes are committed together with the data, so stale partitions are
    detected wherever an earlier run was interrupted. ``build`` returns the rows for the given dates. Dates that are
    no longer in ``sources`` are dropped, and nothing is written if nothing has changed.
    """
    expected_digests = {day: source_digest(source) for day, source in sources.items()}
    version = store.current(table)
    if rebuild or version is None or "sources" not in version.notes:
        dates_to_build = list(expected_digests)
        dates_to_replace = None
    else:
        stored_digests = {
            day and date.fromisoformat(day): digest
            for day, digest in version.notes["sources"]
        }
        if stored_digests == expected_digests:
            return store.read_version(version)
        dates_to_build = [
            day
            for day, digest in expected_digests.items()
            if stored_digests.get(day) != digest
        ]
        dates_to_replace = {
            *dates_to_build,
            *(stored_digests.keys() - expected_digests.keys()),
        }
    metadata = {
        "sources": [
            (day and day.isoformat(), digest)
            for day, digest in expected_digests.items()
        ]
    }
    return store.publish(
        table,
        build(dates_to_build),
        partition_by=[partition_col],
        only_dates=dates_to_replace,
        notes=metadata,
    )


def refresh_recent_days(
    store: TableStore,
    table: str,
    date_col: str,
    aggregate_from: Callable[[date | None], DataFrame],
    as_of: date,
    lookback_days: int,
) -> DataFrame:
    """Recompute the last ``lookback_days`` days and backfill any missed daily runs. The first run is a full build.

    ``aggregate_from`` returns the table's rows from the given date onward, or all rows for ``None``.
    """
    previous_version = store.current(table)
    if previous_version is None:
        refreshed_df = aggregate_from(None)
    else:
        next_run_date = date.fromisoformat(previous_version.notes["as_of"]) + timedelta(
            days=1
        )
        start_date = min(as_of, next_run_date) - timedelta(days=lookback_days - 1)
        refreshed_df = (
            store.read_version(previous_version)
            .filter(col(date_col) < start_date)
            .unionByName(aggregate_from(start_date))
        )
    return store.publish(table, refreshed_df, notes={"as_of": as_of.isoformat()})
