"""Per-customer app activity features over trailing windows of whole months.

Bot traffic can heavily skew events toward one customer. Events are therefore pre-aggregated by day, session or
hour, so for any customer a task processes at most those aggregates or the distinct events of a single hour.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    hour,
    inline,
    lag,
    lead,
    struct,
    transform,
    when,
    zeroifnull,
)

from lendloom.functions.dates import (
    as_date,
    epoch_seconds,
    month_start,
    calendar_month_diff,
)
from lendloom.functions.measures import any_row_matches, is_true, safe_divide
from lendloom.operators.reshape import explode_records
from lendloom.operators.trailing import (
    TrailingWindows,
    collect_history,
    estimate_history_partitions,
    in_window,
    array_sum,
)
from lendloom.plans.feature_tables import FeatureTable

WINDOW_MONTHS = (1, 3, 6)
FEATURE_KEY = ["feature_date", "customer_id", "window_months"]

NIGHT_ENDS, NIGHT_STARTS = 5, 23
SAVINGS_POCKET = "pocket"
MAKE, VERSION = "make", "app_version"


def _counted(events: DataFrame) -> DataFrame:
    return events.filter(col("customer_id").isNotNull() & col("session_id").isNotNull())


def _extract_inputs(events: DataFrame) -> DataFrame:
    columns = [
        "event_time",
        "customer_id",
        "session_id",
        "event_name",
        f"device.{MAKE}",
        f"device.{VERSION}",
    ]
    return _counted(events).select(month_start("event_time").alias("month"), *columns)


def filter_session_events(events: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Return the events from logged-in sessions that fall within the trailing windows."""
    return _counted(events).filter(windows.cover_time("event_time"))


def activity_features(events: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute volume, night usage, session and device change features for each ``FEATURE_KEY`` that has events."""
    windows = TrailingWindows(months, WINDOW_MONTHS)
    events = filter_session_events(events, windows)
    num_partitions = estimate_history_partitions(events)
    customer_histories = (
        _build_volume_history(events, num_partitions)
        .join(
            _build_session_history(events, windows, num_partitions).withColumnRenamed(
                "history", "stretches"
            ),
            "customer_id",
        )
        .join(
            _build_device_history(events, num_partitions).withColumnRenamed(
                "history", "devices"
            ),
            "customer_id",
            "left",
        )
    )
    return (
        windows.cut(customer_histories)
        .withColumn("stretches", F.filter("stretches", _span_matches_window))
        .withColumns(
            {
                "makes": _filter_attribute_entries(MAKE),
                "versions": _filter_attribute_entries(VERSION),
            }
        )
        .select(
            *FEATURE_KEY,
            array_sum("held.events").alias("events"),
            array_sum("held.active_days").alias("active_days"),
            array_max("held.daily_max").alias("daily_max"),
            array_sum("held.night_days").alias("night_days"),
            safe_divide(
                array_sum("held.pocket_events"), array_sum("held.events")
            ).alias("pocket_share"),
            *_session_measures(),
            _count_changes("makes").alias("device_changes"),
            _count_changes("versions").alias("version_changes"),
            array_max("makes.last")["value"].alias("latest_make"),
        )
    )


def _build_volume_history(events: DataFrame, num_partitions: int) -> DataFrame:
    is_night = ~hour("event_time").between(NIGHT_ENDS, NIGHT_STARTS - 1)
    monthly_volume = (
        events.groupBy("customer_id", as_date("event_time").alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(col("event_name").contains(SAVINGS_POCKET)).alias("pocket_events"),
            any_row_matches(is_night).alias("at_night"),
        )
        .repartition(num_partitions, "customer_id")
        .groupBy("customer_id", month_start("day").alias("month"))
        .agg(
            *[F.sum(name).alias(name) for name in ("events", "pocket_events")],
            count("*").alias("active_days"),
            F.max("events").alias("daily_max"),
            count_if("at_night").alias("night_days"),
        )
    )
    history = collect_history(
        "month", "events", "pocket_events", "active_days", "daily_max", "night_days"
    )
    return monthly_volume.groupBy("customer_id").agg(history.alias("history"))


def build_session_features(events: DataFrame, windows: TrailingWindows) -> DataFrame:
    """Compute session counts and durations, clipping sessions that cross a window boundary."""
    windowed_history = windows.cut(
        _build_session_history(events, windows, estimate_history_partitions(events))
    )
    return windowed_history.withColumn(
        "stretches", F.filter("held", _span_matches_window)
    ).select(*FEATURE_KEY, *_session_measures())


def _build_session_history(
    events: DataFrame, windows: TrailingWindows, num_partitions: int
) -> DataFrame:
    """Aggregate each customer's session spans by first and last month and the session's adjacent active months.

    A span runs from one of a session's active months through the same or a later one, so most sessions have only one.
    """
    event_seconds = epoch_seconds("event_time")
    duration = col("last") - col("first")
    session_window = Window.partitionBy("customer_id", "session_id").orderBy("month")
    span_start = struct(col("month").alias("first_month"), "month_before", "first")
    month_columns = ["month", "first_month", "month_before", "month_after"]
    return (
        events.groupBy(
            "customer_id", "session_id", month_start("event_time").alias("month")
        )
        .agg(F.min(event_seconds).alias("first"), F.max(event_seconds).alias("last"))
        .repartition(num_partitions, "customer_id", "session_id")
        .withColumns(
            {
                "month_before": lag("month").over(session_window),
                "month_after": lead("month").over(session_window),
            }
        )
        .withColumn("starts", collect_list(span_start).over(session_window))
        .select("customer_id", "month", "month_after", "last", inline("starts"))
        .filter(calendar_month_diff("first_month", "month") < max(windows.lengths))
        .groupBy("customer_id", *month_columns)
        .agg(
            count("*").alias("sessions"),
            F.sum(duration).alias("seconds"),
            F.max(duration).alias("longest"),
        )
        .repartition(num_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(
            collect_history(*month_columns, "sessions", "seconds", "longest").alias(
                "history"
            )
        )
    )


def _span_matches_window(stretch: Column) -> Column:
    """Check whether a span covers exactly the part of its sessions that falls within the row's window."""
    has_adjacent_month_in_window = is_true(
        in_window(stretch["month_before"]) | in_window(stretch["month_after"])
    )
    return (
        in_window(stretch["day"])
        & in_window(stretch["first_month"])
        & ~has_adjacent_month_in_window
    )


def _session_measures() -> list[Column]:
    session_count = array_sum("stretches.sessions")
    return [
        session_count.alias("sessions"),
        safe_divide(
            array_sum("stretches.seconds", "decimal(38,6)"), session_count
        ).alias("session_seconds_avg"),
        array_max("stretches.longest").cast("double").alias("session_seconds_max"),
    ]


def _aggregate_hourly_device_changes(
    events: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the first value, last value and change count per customer, device attribute (``trait``) and hour."""
    hour_key = ["customer_id", "day", "hour"]
    attributes = explode_records(
        {"trait": attribute, "value": col(attribute)} for attribute in (MAKE, VERSION)
    )
    hour_window = Window.partitionBy(*hour_key, "trait").orderBy("event_time", "value")
    timestamped_value = struct("event_time", "value")
    return (
        events.select(
            "customer_id", "event_time", f"device.{MAKE}", f"device.{VERSION}"
        )
        .distinct()
        .withColumns({"day": as_date("event_time"), "hour": hour("event_time")})
        .repartition(num_partitions, *hour_key)
        .select(*hour_key, "event_time", attributes)
        .filter(col("value").isNotNull())
        .withColumn("is_change", col("value") != lag("value").over(hour_window))
        .groupBy(*hour_key, "trait")
        .agg(
            F.min(timestamped_value).alias("first"),
            F.max(timestamped_value).alias("last"),
            count_if("is_change").alias("changes"),
        )
    )


def _build_device_history(events: DataFrame, num_partitions: int) -> DataFrame:
    """Build each customer's monthly history of device attribute changes.

    A change between consecutive active hours counts only in windows that contain both, and they may be months apart.
    """
    attribute_window = Window.partitionBy("customer_id", "trait").orderBy("day", "hour")
    monthly_changes = (
        _aggregate_hourly_device_changes(events, num_partitions)
        .repartition(num_partitions, "customer_id")
        .withColumn(
            "differs", col("first.value") != lag("last.value").over(attribute_window)
        )
        .withColumn("month_before", month_start(lag("day").over(attribute_window)))
        .groupBy(
            "customer_id", "trait", month_start("day").alias("month"), "month_before"
        )
        .agg(
            F.sum("changes").alias("within"),
            count_if("differs").alias("across"),
            F.max("last").alias("last"),
        )
    )
    history = collect_history(
        "month", "trait", "month_before", "within", "across", "last"
    )
    return monthly_changes.groupBy("customer_id").agg(history.alias("history"))


def _filter_attribute_entries(attribute: str) -> Column:
    return F.filter(
        "devices", lambda entry: in_window(entry["day"]) & (entry["trait"] == attribute)
    )


def _count_changes(entries_column: str) -> Column:
    def count_entry_changes(entry: Column) -> Column:
        return entry["within"] + when(
            in_window(entry["month_before"]), entry["across"]
        ).otherwise(0)

    return zeroifnull(array_sum(transform(entries_column, count_entry_changes)))


FEATURE_TABLE = FeatureTable(
    "app_activity_features",
    "app_events",
    WINDOW_MONTHS,
    _extract_inputs,
    activity_features,
)
