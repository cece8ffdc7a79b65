"""Streams reach the result of the whole table, however the rows are batched and wherever a run stops."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendloom.sources.warehouse import Warehouse
from lendloom.streaming import jobs
from lendloom.streaming.aggregates import journey_progress
from lendloom.streaming.sink import LiveTable
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_statement, connect
from tests.tables import append_to_warehouse, make_df, values

STREAM_SOURCE_TABLES = {
    jobs.contact_volume_alert_stream: ["collection_calls", "notifications"],
    jobs.journey_stage_stream: ["app_events"],
    jobs.live_balance_stream: ["bank_transactions"],
}


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_a_batch_replayed_after_a_crash_counts_once(
    spark, raw, output, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=5)

    def deliver_part(part: int) -> None:
        append_to_warehouse(
            raw, **{name: tables[name][part::3] for name in STREAM_SOURCE_TABLES[job]}
        )

    append_to_warehouse(raw, account_balances=tables["account_balances"])
    deliver_part(0)
    job(spark, raw, output=output)
    deliver_part(1)

    upsert = LiveTable.upsert

    def upsert_then_crash(table, rows):
        upsert(table, rows)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "upsert", upsert_then_crash)
        job(spark, raw, output=output)

    deliver_part(2)
    result = job(spark, raw, output=output, files_per_batch=1)
    assert_matches_statement(
        result.columns, result.collect(), job.__name__, connect(raw)
    )


def test_a_stream_without_files_gives_an_empty_table(spark, raw):
    (raw / "app_events.parquet").mkdir(parents=True)
    result = jobs.journey_stage_stream(spark, raw)
    assert result.isEmpty() and "latest_event_name" in result.columns


def test_the_live_balance_keeps_its_opening_date(spark, raw, output):
    jobs.live_balance_stream(spark, append_to_warehouse(raw), output=output)
    with pytest.raises(ValueError, match="starts from 2024-10-31"):
        jobs.live_balance_stream(
            spark, raw, output=output, opening_date=date(2025, 1, 31)
        )


def test_later_batches_of_the_live_balance_need_only_their_own_rows(
    spark, raw, output, store
):
    accounts = [
        {
            "customer_id": customer,
            "full_date": "2024-10-31",
            "source_table": "CORE",
            "total_balance": 100,
        }
        for customer in ("01", "02")
    ]
    jobs.live_balance_stream(
        spark, append_to_warehouse(raw, account_balances=accounts), output=output
    )
    for part in Path(store.current("opening_balances").path).glob("*.parquet"):
        part.write_text(
            "Deliberately corrupted for the test: reading this file again would fail."
        )

    debit = {
        "customer_id": "01",
        "transaction_status": "SUCCEED",
        "debit_credit_flag": "DEBIT",
    }
    append_to_warehouse(
        raw,
        bank_transactions=[
            {**debit, "transaction_datetime": "2024-11-01", "transaction_amount": 30}
        ],
    )
    live = jobs.live_balance_stream(spark, raw, output=output)
    assert values(live, "customer_id", "opening_balance", "current_balance") == [
        ("01", 100, 70),
        ("02", 100, 100),
    ]
    assert values(
        store.read_version(store.current("live_balances")), "customer_id"
    ) == ["01"]


def test_a_live_table_stores_changes_and_compacts_them(spark, store):
    table = LiveTable(store, "live", ["key"], compact_after=2)
    state, parts = {}, []
    for changes in [
        {"a": 1, "b": 1},
        {"a": 2},
        {"c": 1, "a": None},
        {"b": 3},
        {"c": 4},
    ]:
        table.upsert(make_df(spark, "key string, x int", changes.items()))
        state.update(changes)
        assert dict(values(table.read())) == state
        parts.append(len(store.in_use("live")))
    assert parts == [1, 2, 3, 1, 2]
    assert sum(Path(path).is_dir() for path in store.superseded("live")) == 3


def test_a_running_stream_picks_up_new_files_and_compacts_on_the_way(spark, raw, store):
    event = {
        "customer_id": "01",
        "event_name": "CLICK_DL_entry_banner",
        "event_time": "2025-01-01",
    }
    events = Warehouse(spark, append_to_warehouse(raw, app_events=[event])).stream(
        "app_events"
    )
    table = LiveTable(store, "progress", ["customer_id", "stage"], compact_after=1)

    def wait_for(count: int) -> None:
        deadline = time.monotonic() + 120
        while not (table.exists() and values(table.read(), "event_count") == [count]):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            table.follow, journey_progress(events), every="100 milliseconds"
        )
        try:
            for count in (1, 2):
                wait_for(count)
                append_to_warehouse(raw, app_events=[event])
            wait_for(3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(running.result(), "event_count") == [3]
    assert len(store.in_use("progress")) == 1
