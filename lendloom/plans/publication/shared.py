"""Which of the tables that reports share are out of date, and rebuilding only those.

A report passes over an outdated table and computes it for itself, so after a delivery every report would pay for the
same rebuild. One refresh after each delivery pays for it once, and writes nothing for the tables it left valid.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendloom.plans.collection.jobs import collection_feature_mart
from lendloom.plans.collection.population import Period
from lendloom.plans.collection.study import FEATURE_MART
from lendloom.plans.eligibility.jobs import eligible_offer_panel, person_bridge
from lendloom.plans.marts import BRIDGE, PANEL, PANEL_PARAMS, SCORES_TABLE, Marts
from lendloom.plans.runs import matches_request
from lendloom.plans.scores.jobs import propensity_score_consolidation
from lendloom.plans.takeup import stages
from lendloom.plans.takeup.jobs import CUBE, OUTCOMES, SUMMARY, takeup_dashboard_refresh
from lendloom.sources.store import TableStore, Version

MISSING = "missing"
OTHER_REQUEST = "other request"
OUTDATED = "outdated"
FRESH = "fresh"
REPORT_SCHEMA = "table_name string, job string, found string, changed_inputs string, rebuilt boolean, row_count long"


class Producer(NamedTuple):
    """A job with its ``options``, and for each table that it stores the parameters by which reports ask for it."""

    job: Callable[..., DataFrame]
    options: Mapping[str, Any]
    requests: Mapping[str, Mapping[str, Any]]


class Finding(NamedTuple):
    version: Version | None
    state: str
    changed_inputs: str | None = None


def inspect_table(
    tables: Marts, store: TableStore, table: str, request: Mapping[str, Any]
) -> Finding:
    """Whether a report that makes this request would use the stored table, and if not, why."""
    version = store.current(table)
    if version is None:
        return Finding(None, MISSING)
    if "inputs" not in version.notes or not matches_request(
        version, data_dir=tables.warehouse.root, **request
    ):
        return Finding(version, OTHER_REQUEST)
    changed = sorted(tables.warehouse.changed_since(version.notes["inputs"]))
    return (
        Finding(version, OUTDATED, ", ".join(changed))
        if changed
        else Finding(version, FRESH)
    )


def refresh_shared_tables(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    as_of: date,
    period: Period,
    dry_run: bool = False,
) -> DataFrame:
    """Run each job of which a table is not fresh, after those that it reads, and report on every table.

    Jobs that do not read each other run side by side, so one's tasks fill the cores while another plans, commits files
    or waits for its last task. A job that fails holds up only those that read it, and its error is raised at the end.
    """
    output = store.folder.path
    tables = Marts(spark, data_dir, output)

    def refresh(describe: Callable[[Marts], Producer], *needed: Future) -> list[tuple]:
        for earlier in needed:
            earlier.result()
        job, options, requests = describe(tables)
        findings = {
            table: inspect_table(tables, store, table, request)
            for table, request in requests.items()
        }
        if not dry_run and any(found.state != FRESH for found in findings.values()):
            job(spark, data_dir, output=output, **options)
        report = []
        for table, (before, state, changed) in findings.items():
            after = store.current(table)
            report.append(
                (
                    table,
                    job.__name__,
                    state,
                    changed,
                    after != before,
                    after and _row_count(store, after),
                )
            )
        return report

    with ThreadPoolExecutor() as pool:

        def start(describe: Callable[[Marts], Producer], *needed: Future) -> Future:
            return pool.submit(
                copy_context().run,
                _with_caller_context(spark, refresh),
                describe,
                *needed
            )

        bridge = start(_bridge)
        scores = start(partial(_scores, as_of))
        panel = start(_panel, bridge)
        study = start(partial(_study, period))
        dashboard = start(partial(_dashboard, as_of), bridge, scores)
    rows = [
        row
        for finished in (bridge, panel, study, scores, dashboard)
        for row in finished.result()
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _with_caller_context(spark: SparkSession, work: Callable) -> Callable:
    """The ``work`` for another thread, under this thread's job group, scheduler pool and tags."""
    inherit = inheritable_thread_target(spark)
    # Where Python's threads are not pinned to the JVM's, PySpark hands its argument back.
    return work if inherit is spark else inherit(work)


def _bridge(tables: Marts) -> Producer:
    stored = tables.last_built(BRIDGE)
    return Producer(
        person_bridge, {"buckets": stored and stored.buckets.count}, {BRIDGE: {}}
    )


def _panel(tables: Marts) -> Producer:
    return Producer(eligible_offer_panel, PANEL_PARAMS, {PANEL: PANEL_PARAMS})


def _study(period: Period, tables: Marts) -> Producer:
    return Producer(
        collection_feature_mart, {"period": period}, {FEATURE_MART: {"period": period}}
    )


def _scores(as_of: date, tables: Marts) -> Producer:
    feeds, strict = tables.score_settings()
    return Producer(
        propensity_score_consolidation,
        {"as_of": as_of, "feeds": feeds, "strict": strict},
        {SCORES_TABLE: {}},
    )


def _dashboard(as_of: date, tables: Marts) -> Producer:
    requests = dict.fromkeys(stages.TABLES, {"as_of": as_of})
    requests |= dict.fromkeys([OUTCOMES, CUBE, SUMMARY], tables.scored_request(as_of))
    return Producer(
        takeup_dashboard_refresh, {"as_of": as_of, "keep_fresh": True}, requests
    )


def _row_count(store: TableStore, version: Version) -> int:
    """Stages were counted as they were written. For the other tables Spark adds up the footers of their files."""
    return (
        version.notes["rows"]
        if "rows" in version.notes
        else store.read_version(version).count()
    )
