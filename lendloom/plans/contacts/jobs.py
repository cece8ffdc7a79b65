"""Job entry points for the call log and push reminders."""

from pyspark.sql import DataFrame, SparkSession

from lendloom.plans.contacts import health, logs, monitor
from lendloom.plans.contacts.incremental import refresh_monitor
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def call_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every call status with its outcome class and call count."""
    return logs.count_calls_by_status(Warehouse(spark, data_dir).calls)


def call_log_cleaning(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the vendor's raw call log into a typed table and publish it, along with row counts per defect."""
    store = TableStore(spark, output)
    cleaned_calls = store.publish(
        "cleaned_calls", logs.clean_calls(Warehouse(spark, data_dir).calls)
    )
    store.publish("call_log_defects", logs.count_calls_by_defect(cleaned_calls))
    return cleaned_calls


def unified_contact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union collection calls and push reminders into one activity log."""
    warehouse = Warehouse(spark, data_dir)
    return logs.build_contact_log(warehouse.calls, warehouse.notifications)


def contact_daily_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rebuild: bool = False
) -> DataFrame:
    """Refresh the daily contact monitoring table and publish each log's latest activity date.

    The table is partitioned by date, and only dates whose contacts have changed are reprocessed. Late-arriving calls
    and push read-status updates are applied to their original partition regardless of age, and reruns are idempotent.
    """
    store = TableStore(spark, output)
    daily_monitor = refresh_monitor(store, Warehouse(spark, data_dir), rebuild=rebuild)
    store.publish(
        "contact_log_freshness", monitor.get_latest_activity_dates(daily_monitor)
    )
    return daily_monitor


def contact_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contact channel's volume and results by weekday, to show gaps in weekend coverage."""
    return monitor.build_weekday_profile(unified_contact_log(spark, data_dir))


def multichannel_contact_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish one row per loan with its phone, messenger and push contact counts."""
    contact_counts = monitor.count_contacts_per_loan(
        unified_contact_log(spark, data_dir)
    )
    return TableStore(spark, output).publish("multichannel_contacts", contact_counts)


def notification_read_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the read rate of reminders and overdue notices by send hour."""
    return monitor.compute_read_rate_by_hour(Warehouse(spark, data_dir).notifications)


def contact_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily data quality report for the call and push feeds."""
    warehouse = Warehouse(spark, data_dir)
    return health.build_feed_health_report(warehouse.calls, warehouse.notifications)


def call_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with anomalous collection data, returning one row per finding."""
    warehouse = Warehouse(spark, data_dir)
    return health.find_anomalies(warehouse.loans, warehouse.calls)
