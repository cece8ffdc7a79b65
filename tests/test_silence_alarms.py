"""Tests that zero-activity alarms are raised exactly once as days close, and cleared by late-arriving rows."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lendloom.sources.warehouse import Warehouse
from lendloom.streaming import silence
from lendloom.streaming.jobs import contact_silence_alarm_stream
from lendloom.streaming.silence import HISTORY, OPEN, SilenceMonitor
from tests.probes import stop, count_writes
from tests.tables import append_to_warehouse, values

CALL = "Collection_Call"
PUSH = "Push_Notification"


def march_date(day: int) -> date:
    return date(2025, 3, day)


def call(day: int, **overrides) -> dict:
    return {"call_date": march_date(day).isoformat(), "card_no": "1", **overrides}


def push(day: int, code: str = "DL_Overdue_Reminder") -> dict:
    return {"created_at": f"{march_date(day)} 23:59:59", "notification_code": code}


@pytest.fixture
def run(spark, raw, output):
    def run_stream(as_of_day: int, **options):
        options = {
            "output": output,
            "first_day": march_date(3),
            "as_of": march_date(as_of_day),
            **options,
        }
        return contact_silence_alarm_stream(spark, append_to_warehouse(raw), **options)

    return run_stream


def get_alarm_streaks(alarms_df) -> list[tuple]:
    rows = values(
        alarms_df, "activity_date", "activity_type", "both_silent", "silent_days"
    )
    return [(activity_date.day, *rest) for activity_date, *rest in rows]


def history(store) -> list[tuple]:
    rows = values(
        store.read(HISTORY), "activity_date", "activity_type", "raised_in", "cleared_in"
    )
    return [(activity_date.day, *rest) for activity_date, *rest in rows]


def test_alarms_are_raised_as_days_close_and_cleared_by_matching_late_rows(
    run, raw, store
):
    invalid_calls = [call(4, card_no=None), call(4, call_date="2025-3-4")]
    append_to_warehouse(
        raw, collection_calls=[call(1), call(3), call(7), *invalid_calls]
    )
    append_to_warehouse(raw, notifications=[push(3), push(4), push(5, "")])
    assert get_alarm_streaks(run(4)) == []
    assert values(run(5)) == [
        (march_date(4), CALL, "Tuesday", "CRITICAL: Zero activity", False, 1)
    ]
    assert get_alarm_streaks(run(7)) == [
        (4, CALL, False, 1),
        (5, CALL, True, 2),
        (5, PUSH, True, 1),
        (6, CALL, True, 3),
        (6, PUSH, True, 2),
    ]

    append_to_warehouse(raw, collection_calls=[call(5), call(5), call(3)])
    expected_alarms = [
        (4, CALL, False, 1),
        (5, PUSH, False, 1),
        (6, CALL, True, 1),
        (6, PUSH, True, 2),
    ]
    assert get_alarm_streaks(run(7)) == expected_alarms
    write_count = count_writes(store, OPEN)
    assert (
        get_alarm_streaks(run(7)) == get_alarm_streaks(run(5)) == expected_alarms
        and count_writes(store, OPEN) == write_count
    )
    assert history(store) == [
        (4, CALL, 2, None),
        (5, CALL, 3, 4),
        (5, PUSH, 3, None),
        (6, CALL, 3, None),
        (6, PUSH, 3, None),
    ]


def test_empty_logs_raise_both_alarms_for_every_closed_day(run):
    assert get_alarm_streaks(run(2)) == get_alarm_streaks(run(3)) == []
    assert get_alarm_streaks(run(5)) == [
        (3, CALL, True, 1),
        (3, PUSH, True, 1),
        (4, CALL, True, 2),
        (4, PUSH, True, 2),
    ]
    with pytest.raises(ValueError, match="start from 2025-03-03"):
        run(5, first_day=march_date(4))


def test_backlog_raises_no_false_alarms(run, raw, store):
    for day in (3, 4, 5):
        append_to_warehouse(
            raw, collection_calls=[call(day)], notifications=[push(day)]
        )
    assert get_alarm_streaks(run(6, files_per_batch=1)) == history(store) == []


@pytest.mark.parametrize("history_was_stored", [False, True])
def test_restart_after_failure_neither_loses_nor_duplicates_alarms(
    run, raw, store, monkeypatch, history_was_stored
):
    append_to_warehouse(raw, notifications=[push(3), push(4)])
    run(3)
    original_record = SilenceMonitor.record
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        if history_was_stored:
            patch.setattr(
                SilenceMonitor, "record", lambda *args: stop(original_record(*args))
            )
        else:
            patch.setattr(silence, "updated_history", stop)
        run(5)
    assert get_alarm_streaks(run(5)) == [(3, CALL, False, 1), (4, CALL, False, 2)]
    append_to_warehouse(raw, collection_calls=[call(3)])
    assert get_alarm_streaks(run(5)) == [(4, CALL, False, 1)]
    assert history(store) == [(3, CALL, 1, 2), (4, CALL, 1, None)]


def test_running_monitor_detects_date_rollover_without_new_rows(spark, raw, store):
    warehouse = Warehouse(spark, append_to_warehouse(raw, notifications=[push(3)]))
    clock_dates = [march_date(3)]
    log_streams = [
        warehouse.stream(name) for name in ("collection_calls", "notifications")
    ]

    def wait_for_alarms(expected_alarms: list) -> None:
        deadline = time.monotonic() + 60
        while not (
            store.current(OPEN)
            and get_alarm_streaks(store.read(OPEN)) == expected_alarms
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            SilenceMonitor(store, march_date(3)).follow,
            *log_streams,
            lambda: clock_dates[-1],
            "200 milliseconds",
        )
        try:
            wait_for_alarms([])
            time.sleep(2)
            clock_dates.append(march_date(4))
            wait_for_alarms([(3, CALL, False, 1)])
            append_to_warehouse(raw, collection_calls=[call(3)])
            wait_for_alarms([])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().isEmpty()
