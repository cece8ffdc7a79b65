"""Loan journey session metrics: time spent in each stage and gaps between sessions.

Both need lead/lag over time-ordered rows, and a bot's session or history can be arbitrarily large. To limit skew,
window functions first run within each clock hour, then across the much smaller set of hourly aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from lendloom.functions.dates import epoch_seconds
from lendloom.functions.measures import total
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.plans.journeys.stages import (
    OTHER_STAGE,
    STAGES,
    extract_loan_events,
    stage_number,
)

SESSION_KEY = ["customer_id", "session_id"]
STAGE_SECONDS_COLUMNS = {
    number: f"seconds_{stage}" for number, stage in enumerate(STAGES, 1)
}


def build_journey_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its per-customer sequence number, start, end and seconds per stage.

    ``seconds_away`` is the gap since the end of the customer's previous session.
    """
    sessions = materialise(_aggregate_stage_durations(events)).withColumn(
        "hour", _epoch_hour("started_at")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("hour")
    last_end = max_by("ended_at", struct("started_at", "session_id"))
    hourly_sessions = sessions.groupBy("customer_id", "hour").agg(
        count("*").alias("sessions"), last_end.alias("last_end")
    )
    hourly_offsets = hourly_sessions.select(
        "customer_id",
        "hour",
        (F.sum("sessions").over(customer_window) - col("sessions")).alias(
            "earlier_sessions"
        ),
        lag("last_end").over(customer_window).alias("earlier_end"),
    )

    hour_window = Window.partitionBy("customer_id", "hour").orderBy(
        "started_at", "session_id"
    )
    previous_end = coalesce(lag("ended_at").over(hour_window), "earlier_end")
    return lookup_join(
        sessions, hourly_offsets, ["customer_id", "hour"], "inner"
    ).select(
        *SESSION_KEY,
        (col("earlier_sessions") + row_number().over(hour_window)).alias(
            "session_number"
        ),
        "started_at",
        "ended_at",
        "events",
        *STAGE_SECONDS_COLUMNS.values(),
        _seconds_between(previous_end, col("started_at"))
        .cast("double")
        .alias("seconds_away"),
    )


def _aggregate_stage_durations(events: DataFrame) -> DataFrame:
    event_time = col("event_time")
    stage = col("stage")
    # When events share a timestamp, attribute the duration to the furthest journey stage among them.
    event_durations = (
        extract_loan_events(events)
        .filter(col("session_id").isNotNull() & (stage != OTHER_STAGE))
        .groupBy(*SESSION_KEY, event_time)
        .agg(count("*").alias("events"), F.max(stage_number()).alias("stage"))
        .withColumn("hour", _epoch_hour("event_time"))
        .withColumn(
            "lasts",
            _seconds_between(
                event_time,
                lead(event_time).over(
                    Window.partitionBy(*SESSION_KEY, "hour").orderBy(event_time)
                ),
            ),
        )
    )
    hourly_durations = event_durations.groupBy(*SESSION_KEY, "hour").agg(
        F.sum("events").alias("events"),
        F.min(event_time).alias("started_at"),
        F.max(event_time).alias("ended_at"),
        max_by(stage, event_time).alias("stage"),
        *[
            total("lasts", stage == number).alias(name)
            for number, name in STAGE_SECONDS_COLUMNS.items()
        ],
    )
    next_start = lead("started_at").over(
        Window.partitionBy(*SESSION_KEY).orderBy("hour")
    )
    return (
        hourly_durations.withColumn(
            "lasts", _seconds_between(col("ended_at"), next_start)
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("events").alias("events"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[
                (F.sum(name) + total("lasts", stage == number))
                .cast("double")
                .alias(name)
                for number, name in STAGE_SECONDS_COLUMNS.items()
            ],
        )
    )


def _epoch_hour(timestamp_column: str) -> Column:
    return floor(epoch_seconds(timestamp_column).cast("long") / 3600)


def _seconds_between(start: Column, end: Column) -> Column:
    return epoch_seconds(end) - epoch_seconds(start)
