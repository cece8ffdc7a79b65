"""Tests for overwriting individual date partitions of a stored table and detecting which ones are stale."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendloom.plans.refresh import refresh_changed_dates
from lendloom.sources.inventory import FileInventory
from lendloom.sources.warehouse import Warehouse
from tests.probes import count_files_read, last_written_dates, stop, count_writes
from tests.tables import append_to_warehouse, make_df, values

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))


def replace(store, rows, dates, **options):
    df = make_df(store.spark, "day date, value int", rows)
    return store.publish("days", df, partition_by=["day"], only_dates=dates, **options)


def test_overwrites_only_requested_partitions_and_drops_empty_ones(store):
    replace(store, [(FIRST, 1), (SECOND, 2), (THIRD, 3), (None, 4)], None)
    assert values(replace(store, [(SECOND, 20)], [SECOND, THIRD])) == [
        (None, 4),
        (FIRST, 1),
        (SECOND, 20),
    ]
    assert last_written_dates(store, "days") == ["2025-01-02"]
    assert values(replace(store, [(None, 40)], [None])) == [
        (None, 40),
        (FIRST, 1),
        (SECOND, 20),
    ]
    assert count_files_read(store.read("days").filter("day = '2025-01-01'")) == 1
    assert values(replace(store, [], [None, FIRST, SECOND])) == []


def test_superseded_lists_exactly_the_unreferenced_files(store, output):
    replace(store, [(FIRST, 1), (SECOND, 2)], None)
    for value in (20, 200):
        replace(store, [(SECOND, value)], [SECOND])
    superseded_files = {
        file
        for path in store.superseded("days")
        for file in Path(path).rglob("*.parquet")
    }
    active_files = {
        Path(file.removeprefix("file://")) for file in store.read("days").inputFiles()
    }
    assert (
        len(active_files) == 2
        and superseded_files == set(Path(output).rglob("*.parquet")) - active_files
    )


def test_failed_or_invalid_overwrite_leaves_table_unchanged(spark, store):
    replace(store, [(FIRST, 1), (SECOND, 2)], None)
    with pytest.raises(InterruptedError):
        replace(store, [(SECOND, 20)], [SECOND], check=stop)
    with pytest.raises(ValueError, match="day=2025-01-01 would replace a partition"):
        replace(store, [(FIRST, 10), (SECOND, 20)], [SECOND])
    with pytest.raises(ValueError, match="other columns"):
        store.publish(
            "days",
            make_df(spark, "day date, text string", []),
            partition_by=["day"],
            only_dates=[],
        )
    assert values(store.read("days")) == [(FIRST, 1), (SECOND, 2)]


def test_refresh_rebuilds_only_dates_with_changed_sources(spark, store):
    def refresh(sources: dict, **options) -> list:
        rebuilt_dates = []

        def build(dates):
            rebuilt_dates.extend(dates)
            return make_df(
                spark, "day date, value int", [(day, sources[day]) for day in dates]
            )

        refreshed_df = refresh_changed_dates(
            store, "days", "day", sources, build, **options
        )
        assert dict(values(refreshed_df)) == sources
        return rebuilt_dates

    assert refresh({FIRST: 1, SECOND: 2, None: 0}) == [FIRST, SECOND, None]
    assert (
        refresh({FIRST: 1, SECOND: 2, None: 0}) == []
        and count_writes(store, "days") == 1
    )
    assert refresh({SECOND: 20, THIRD: 3, None: 0}) == [SECOND, THIRD]
    assert refresh({SECOND: 20, THIRD: 3}, rebuild=True) == [SECOND, THIRD]


def whitelist_row(
    business_date: date, customer_id: str | None, category: str | None = None
) -> dict:
    return {
        "business_date": business_date,
        "customer_id": customer_id,
        "category": category,
    }


def make_inventory(store, raw) -> FileInventory:
    return FileInventory(
        store,
        "files",
        Warehouse(store.spark, raw),
        {"whitelist_history": lambda df: df},
    )


def test_date_digest_depends_on_row_content_not_file_layout(store, raw, tmp_path):
    def get_digests() -> dict:
        return make_inventory(store, raw).digests("whitelist_history")

    append_to_warehouse(
        raw, whitelist_history=[whitelist_row(FIRST, "01"), whitelist_row(SECOND, "01")]
    )
    original = get_digests()
    append_to_warehouse(raw, whitelist_history=[whitelist_row(SECOND, "01")] * 2)
    after_append = get_digests()
    assert (
        after_append[FIRST] == original[FIRST]
        and after_append[SECOND] != original[SECOND]
    )

    table_dir = raw / "whitelist_history.parquet"
    older_file, newer_file = sorted(table_dir.iterdir())
    pq.write_table(pq.read_table(table_dir), older_file)
    newer_file.unlink()
    assert get_digests() == after_append

    append_to_warehouse(tmp_path, whitelist_history=[whitelist_row(FIRST, None, "01")])
    pq.write_table(pq.read_table(tmp_path / table_dir.name), older_file)
    assert list(get_digests()) == [FIRST] and get_digests()[FIRST] != original[FIRST]


def test_reads_only_inventoried_files_containing_requested_date(store, raw):
    for day in (FIRST, SECOND, THIRD):
        inventory = make_inventory(
            store,
            append_to_warehouse(raw, whitelist_history=[whitelist_row(day, "01")]),
        )
    assert count_files_read(inventory.raw_rows("whitelist_history", [SECOND])) == 1
    append_to_warehouse(raw, whitelist_history=[whitelist_row(THIRD, "02")])
    assert values(inventory.raw_rows("whitelist_history", [THIRD]), "customer_id") == [
        "01"
    ]
    assert inventory.raw_rows("whitelist_history", [date(2025, 2, 1)]).isEmpty()
