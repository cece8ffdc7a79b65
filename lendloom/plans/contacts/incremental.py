"""Incremental refresh of the daily contact monitor.

An inventory of the log files, stored alongside the monitor, identifies the dates whose contacts have changed. Only
those partitions are recomputed and overwritten; contacts without a valid date form a separate null partition.
There is no cutoff for late-arriving data.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lendloom.functions.dates import is_in_dates, start_of_day
from lendloom.operators.reshape import move_column_first
from lendloom.plans.contacts import monitor
from lendloom.plans.contacts.logs import (
    extract_call_contacts,
    build_contact_log,
    extract_push_contacts,
)
from lendloom.plans.refresh import refresh_changed_dates
from lendloom.session import get_shuffle_partitions
from lendloom.sources.inventory import Extract, FileInventory
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse

MONITOR = "contact_daily_monitor"
INVENTORY = "contact_log_files"
DATE_COLUMN = "activity_date"

CALLS = "collection_calls"
PUSHES = "notifications"
LOG_EXTRACTORS: dict[str, Extract] = {
    CALLS: lambda df: move_column_first(extract_call_contacts(df), DATE_COLUMN),
    PUSHES: lambda df: move_column_first(extract_push_contacts(df), DATE_COLUMN),
}


def refresh_monitor(
    store: TableStore, warehouse: Warehouse, *, rebuild: bool = False
) -> DataFrame:
    """Refresh the stored monitor incrementally. Use ``rebuild`` for a full refresh after its definition changes."""
    inventory = FileInventory(store, INVENTORY, warehouse, LOG_EXTRACTORS, rebuild)
    call_digests, push_digests = map(inventory.digests, LOG_EXTRACTORS)
    source_digests = {
        day: (call_digests.get(day), push_digests.get(day))
        for day in call_digests | push_digests
    }

    def build_partitions(dates: Sequence[date | None]) -> DataFrame:
        non_null_dates = sorted(filter(None, dates))
        calls = inventory.raw_rows(CALLS, dates)
        if None not in dates:
            calls = calls.filter(
                col("call_date").isin([day.isoformat() for day in non_null_dates])
            )
        pushes = inventory.raw_rows(PUSHES, dates).filter(
            _date_range_predicate("created_at", non_null_dates)
        )
        activity = monitor.daily_activity(
            build_contact_log(calls, pushes).filter(is_in_dates(DATE_COLUMN, dates))
        )
        # Each date has only one row per status and channel, so write it as a single small file.
        return activity.repartition(
            get_shuffle_partitions(warehouse.spark), DATE_COLUMN
        )

    return refresh_changed_dates(
        store, MONITOR, DATE_COLUMN, source_digests, build_partitions, rebuild
    )


def _date_range_predicate(timestamp_col: str, dates: Sequence[date]) -> Column:
    """Build a predicate with one timestamp range per month, from the first to the last of ``dates`` in that month.

    ``dates`` must be sorted. Plain range comparisons allow predicate pushdown to the scan.
    """
    months = [
        list(month_dates)
        for _, month_dates in groupby(dates, lambda day: day.replace(day=1))
    ]
    ranges = [
        (col(timestamp_col) >= start_of_day(month[0]))
        & (col(timestamp_col) < start_of_day(month[-1]) + timedelta(days=1))
        for month in months
    ]
    return reduce(or_, ranges, lit(False))
