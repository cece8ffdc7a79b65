"""Alarms for closed days with no calls or no push reminders.

A day without activity has no rows to trigger a micro-batch or advance a watermark, so a clock stream acts as a
heartbeat: each new date is written as a small file that closes all earlier days. State is one row per day and
never expires, so late data clears its alarm regardless of age. One checkpoint covers the clock and both logs.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    date_sub,
    explode,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from lendloom.functions.dates import as_date
from lendloom.operators.reshape import explode_records, union_all
from lendloom.plans.contacts.logs import (
    CALL,
    PUSH,
    filter_dated_calls,
    filter_loan_pushes,
)
from lendloom.sources.store import TableStore
from lendloom.streaming.aggregates import NO_CALLS, NO_PUSHES
from lendloom.streaming.sink import running

OPEN = "open_silence_alarms"
HISTORY = "silence_alarm_history"
CLOCK = "silence_clock"
ALARM_KEY = ["activity_date", "activity_type", "alarm"]

CLOCK_POLL_INTERVAL_SECONDS = 1


def aggregate_daily_activity(
    calls: DataFrame, notifications: DataFrame, clock: DataFrame, first_day: date
) -> DataFrame:
    """Count calls and pushes per day from ``first_day``, and flag days before the latest clock date as closed."""
    closed_days = explode(sequence(lit(first_day), date_sub("today", 1)))
    streams = [
        filter_dated_calls(calls).select(
            col("call_day").alias("activity_date"), lit(1).alias("call")
        ),
        filter_loan_pushes(notifications).select(
            as_date("created_at").alias("activity_date"), lit(1).alias("push")
        ),
        clock.filter(col("today") > first_day).select(
            closed_days.alias("activity_date"), "today"
        ),
    ]
    return (
        union_all(streams)
        .filter(col("activity_date") >= first_day)
        .groupBy("activity_date")
        .agg(
            count("call").alias("calls"),
            count("push").alias("pushes"),
            (count("today") > 0).alias("closed"),
        )
    )


def get_open_alarms(days: DataFrame) -> DataFrame:
    """Return one row per closed day and activity type with no events, with the consecutive silent days so far."""
    no_calls = col("calls") == 0
    no_pushes = col("pushes") == 0
    alarms = explode_records(
        {"activity_type": activity_type, "alarm": alarm, "is_silent": is_silent}
        for activity_type, alarm, is_silent in [
            (CALL, NO_CALLS, no_calls),
            (PUSH, NO_PUSHES, no_pushes),
        ]
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    activity_window = Window.partitionBy("activity_type").orderBy("activity_date")
    streak_window = Window.partitionBy("activity_type", "streak").orderBy(
        "activity_date"
    )
    return (
        days.filter("closed")
        .select("activity_date", alarms, (no_calls & no_pushes).alias("both_silent"))
        .filter("is_silent")
        .withColumn(
            "streak", unix_date("activity_date") - row_number().over(activity_window)
        )
        .select(
            "activity_date",
            "activity_type",
            date_format("activity_date", "EEEE").alias("day_of_week"),
            "alarm",
            "both_silent",
            row_number().over(streak_window).alias("silent_days"),
        )
    )


def updated_history(
    history: DataFrame | None, open_alarms: DataFrame, batch_id: int
) -> DataFrame:
    """Return one row per alarm with the IDs of the batches that raised and cleared it. Idempotent on batch replay."""
    updates = open_alarms.select(*ALARM_KEY).withColumns(
        {
            "raised_in": lit(batch_id).cast("long"),
            "cleared_in": lit(None).cast("long"),
            "is_open": lit(True),
        }
    )
    cleared_in = when(
        count("is_open") == 0, coalesce(F.min("cleared_in"), lit(batch_id))
    )
    return (
        (updates if history is None else union_all([history, updates]))
        .groupBy(*ALARM_KEY)
        .agg(F.min("raised_in").alias("raised_in"), cleared_in.alias("cleared_in"))
    )


class SilenceMonitor:
    """Maintains the alarm tables from ``first_day`` onwards, and the clock stream that closes each day."""

    def __init__(self, store: TableStore, first_day: date):
        self.store = store
        self.first_day = first_day
        file_names = store.folder.names_in(CLOCK)
        dates = [
            date.fromisoformat(name.removesuffix(".txt"))
            for name in file_names
            if name.endswith(".txt")
        ]
        if dates and dates[0] != first_day:
            raise ValueError(
                f"The alarms under {store.folder.path} start from {dates[0]}; use another output"
            )
        self._today = max(dates, default=date.min)
        self._advance_clock(first_day)

    def follow(
        self,
        calls: DataFrame,
        notifications: DataFrame,
        clock: Callable[[], date],
        every: str | None = None,
    ) -> DataFrame:
        """Process both streams, close all days before the date returned by ``clock``, and return the open alarms.

        The backlog is processed before the clock advances, so unprocessed rows do not cause false alarms.
        If ``every`` is set, the query then runs continuously and polls ``clock``. Closed days are never reopened.
        """
        ticks = self.store.spark.readStream.text(
            f"{self.store.folder.path}/{CLOCK}", pathGlobFilter="*.txt"
        )
        clock_dates = ticks.select(col("value").cast("date").alias("today"))
        daily_activity = aggregate_daily_activity(
            calls, notifications, clock_dates, self.first_day
        )
        with running(
            daily_activity, self.store, OPEN, self.record, "complete"
        ) as query:
            query.awaitTermination()
        if self._advance_clock(clock()) or every:
            with running(
                daily_activity, self.store, OPEN, self.record, "complete", every
            ) as query:
                while not query.awaitTermination(CLOCK_POLL_INTERVAL_SECONDS):
                    self._advance_clock(clock())
        return self.store.read(OPEN)

    def record(self, days: DataFrame, batch_id: int) -> None:
        """Write the open alarms and history. After a partial failure, Spark replays the batch with the same ID."""
        open_alarms = self.store.publish(OPEN, get_open_alarms(days).repartition(1))
        history = self.store.read(HISTORY) if self.store.current(HISTORY) else None
        self.store.publish(
            HISTORY, updated_history(history, open_alarms, batch_id).coalesce(1)
        )

    def _advance_clock(self, today: date) -> bool:
        if today <= self._today:
            return False
        self.store.folder.create_text(f"{CLOCK}/{today}.txt", today.isoformat())
        self._today = today
        return True
