"""Jobs that analyze app journeys, marketing messages and loan applications."""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import FEATURE_MONTHS, REVIEW_DATE
from lendloom.operators.lineage import materialise
from lendloom.plans.eligibility.panel import PANEL_KEY
from lendloom.plans.journeys import activity, applications, marketing, sessions, stages
from lendloom.plans.marts import Marts
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse

TIMELINE_START = date(2025, 3, 1)


def journey_channel_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Join each taken-up offer's in-app journey to the marketing touches that preceded take-up.

    Both sides are aggregated and written as ``offer_journeys`` and ``offer_touches`` before the join. This
    avoids fan-out between the two event logs and lets an interrupted run reuse its completed stages.
    """
    tables = Marts(spark, data_dir, marts, output=output)
    warehouse = tables.warehouse
    get_panel = cache(lambda: materialise(tables.panel()))
    events = warehouse.app_events
    with tables.run("journey_channel_mart", resume=resume, marts=marts) as run:
        journeys = run.stage(
            "offer_journeys", lambda: stages.build_stage_summary(get_panel(), events)
        )
        touches = run.stage(
            "offer_touches",
            lambda: marketing.touch_counters(
                get_panel(), events, warehouse.notifications
            ),
        )
        return run.stage(
            "journey_channel_mart", lambda: journeys.join(touches, PANEL_KEY)
        )


def journey_stage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each customer's loan events in each journey stage."""
    return stages.compute_stage_shares(Warehouse(spark, data_dir).app_events)


def journey_stage_summary(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Summarize activity and days to agreement for each journey stage of each taken-up offer."""
    tables = Marts(spark, data_dir, marts)
    return stages.build_stage_summary(
        materialise(stages.filter_taken_up_offers(tables.panel())),
        tables.warehouse.app_events,
    )


def journey_dropoff_funnel(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Build the journey drop-off funnel for customers with offers, by month, carry-over status and take-up."""
    tables = Marts(spark, data_dir, marts)
    return stages.build_dropoff_funnel(
        materialise(tables.panel()), tables.warehouse.app_events
    )


def loan_journey_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan journey session with its time per stage and the gap since the previous session."""
    return sessions.build_journey_sessions(Warehouse(spark, data_dir).app_events)


def channel_touch_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish marketing send and click counts on five channels for the period each eligible offer was open."""
    tables = Marts(spark, data_dir, marts)
    warehouse = tables.warehouse
    panel = materialise(tables.panel())
    touch_counts = marketing.touch_counters(
        panel, warehouse.app_events, warehouse.notifications
    )
    return TableStore(spark, output).publish("offer_touches", touch_counts)


def channel_effectiveness(
    spark: SparkSession, data_dir: str, *, marts: str | None = None
) -> DataFrame:
    """Report reach and click rate by marketing channel and take-up outcome."""
    tables = Marts(spark, data_dir, marts)
    warehouse = tables.warehouse
    panel = materialise(tables.panel())
    touch_counts = marketing.touch_counters(
        panel, warehouse.app_events, warehouse.notifications
    )
    return marketing.summarize_channel_performance(panel, touch_counts)


def offer_notification_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = REVIEW_DATE,
    since: date = TIMELINE_START,
) -> DataFrame:
    """Return loan marketing events with their timing relative to the customer's open offer on a given day."""
    warehouse = Warehouse(spark, data_dir)
    return marketing.build_notification_timeline(
        warehouse.offers, warehouse.app_events, day, since
    )


def campaign_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers reached by loan campaigns, monthly and overall."""
    return marketing.reach(Warehouse(spark, data_dir).app_events)


def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each app event property, since their types are not enforced."""
    return applications.profile_event_properties(Warehouse(spark, data_dir).app_events)


def application_approval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loan applications and approvals by partner and product."""
    return applications.build_approval_report(Warehouse(spark, data_dir).app_events)


def offer_application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly customer funnel from offer to application to approval."""
    warehouse = Warehouse(spark, data_dir)
    return applications.build_application_funnel(warehouse.offers, warehouse.app_events)


def app_activity_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    months: Sequence[date] = FEATURE_MONTHS,
    keep_fresh: bool = False,
) -> DataFrame:
    """Build per-customer app usage, session and device features over trailing 1-, 3- and 6-month windows.

    Features are written to ``app_activity_features``, partitioned by month. Rerunning ``months`` picks up their
    late-arriving events and leaves other partitions unchanged. With ``keep_fresh``, only the months whose source
    events have changed are rebuilt.
    """
    return activity.FEATURE_TABLE.refresh(
        TableStore(spark, output), Warehouse(spark, data_dir), months, keep_fresh
    )
