"""Streaming jobs.

Each job incrementally processes the files added since its last run with the same ``output`` and returns
its result table. Set ``every`` to a trigger interval (such as '1 minute') to run continuously instead.
``files_per_batch`` limits the micro-batch size while the job processes a backlog.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse
from lendloom.streaming import aggregates
from lendloom.streaming.silence import SilenceMonitor
from lendloom.streaming.sink import LiveTable

# Date of the closing balance snapshot that initialises the live balance table.
OPENING_DATE = date(2024, 10, 31)

# The first day on which both contact logs were expected.
FIRST_LOGGED_DAY = date(2024, 10, 1)


def contact_volume_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    low_volume: int = aggregates.LOW_CALL_VOLUME,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count collection calls and push reminders per day, with alerts on low or zero volume."""
    warehouse = Warehouse(spark, data_dir)
    calls = warehouse.stream("collection_calls", files_per_batch)
    notifications = warehouse.stream("notifications", files_per_batch)
    table = LiveTable(TableStore(spark, output), "contact_volumes", ["activity_date"])
    return table.follow(
        aggregates.contact_volumes(calls, notifications, low_volume), every
    )


def contact_silence_alarm_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date = FIRST_LOGGED_DAY,
    as_of: date = AS_OF_DATE,
    wall_clock: bool = False,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the open alarms for closed days with no calls or no push reminders. Late data clears its alarm.

    Every day from ``first_day`` up to but excluding ``as_of`` is closed, whether or not any data has arrived.
    With ``wall_clock``, the current UTC date replaces ``as_of``, which suits a continuously running job.
    ``silence_alarm_history`` has one row per alarm with the IDs of the batches that raised and cleared it, so a
    notifier only needs to track the last batch ID it has sent.
    """
    warehouse = Warehouse(spark, data_dir)
    return SilenceMonitor(TableStore(spark, output), first_day).follow(
        warehouse.stream("collection_calls", files_per_batch),
        warehouse.stream("notifications", files_per_batch),
        lambda: datetime.now(UTC).date() if wall_clock else as_of,
        every,
    )


def journey_stage_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the event count and latest event time per customer and loan journey stage."""
    events = Warehouse(spark, data_dir).stream("app_events", files_per_batch)
    table = LiveTable(
        TableStore(spark, output), "journey_progress", ["customer_id", "stage"]
    )
    return table.follow(aggregates.journey_progress(events), every)


def live_balance_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    opening_date: date = OPENING_DATE,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each customer's live balance: the closing balance on ``opening_date`` plus subsequent transactions."""
    warehouse = Warehouse(spark, data_dir)
    store = TableStore(spark, output)
    if store.current("opening_balances") is None:
        balances = aggregates.opening_balances(warehouse.balances, opening_date)
        store.publish(
            "opening_balances", balances, notes={"date": opening_date.isoformat()}
        )
    version = store.current("opening_balances")
    if version.notes["date"] != opening_date.isoformat():
        raise ValueError(
            f"The live table under {output} starts from {version.notes['date']}; use another output"
        )

    opening_balances = spark.readStream.schema(
        store.read_version(version).schema
    ).parquet(version.path)
    transactions = warehouse.stream("bank_transactions", files_per_batch)
    table = LiveTable(store, "live_balances", ["customer_id"])
    return table.follow(
        aggregates.live_balances(opening_balances, transactions, opening_date), every
    )
