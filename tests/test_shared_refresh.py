"""Tests that a single refresh rebuilds only the shared tables downstream of newly arrived data."""

from datetime import date
from threading import Barrier

import pytest

from lendloom.operators.checks import DataQualityError
from lendloom.plans.collection.study import FEATURE_MART
from lendloom.plans.eligibility.jobs import person_bridge
from lendloom.plans.marts import BRIDGE, PANEL, SCORES_TABLE, Marts
from lendloom.plans.publication import shared
from lendloom.plans.publication.jobs import shared_table_refresh
from lendloom.plans.runs import Run
from lendloom.plans.takeup.jobs import CUBE, takeup_dashboard_refresh
from tests.awkward import generate_edge_case_tables
from tests.compare import connect
from tests.probes import count_spark_jobs, count_writes
from tests.tables import append_to_warehouse, values

TABLES = generate_edge_case_tables(seed=3)
LATE_ARRIVING_TABLES = ("whitelist_history", "propensity_feeds")


def test_rebuild_preserves_settings_and_invalid_scores_block_only_the_dashboard(
    spark, raw, output, store
):
    marts = Marts(spark, append_to_warehouse(raw), output=output)
    marts.publish(SCORES_TABLE, marts.scores(), {"strict": True})
    person_bridge(spark, raw, output=output, buckets=3)
    september_score = {
        "feed": "new_sept",
        "primary_key": "01|A|2025-09-30",
        "scores": 0.5,
        "scores_bin": 5.0,
    }
    append_to_warehouse(
        raw,
        propensity_feeds=[september_score],
        customer_snapshots=[{"customer_id": "01"}],
    )

    with pytest.raises(DataQualityError, match="score months are missing"):
        shared_table_refresh(spark, raw, output=output)
    assert [
        count_writes(store, table)
        for table in (BRIDGE, PANEL, FEATURE_MART, SCORES_TABLE, CUBE)
    ] == [2, 1, 1, 1, 0]
    assert store.current(BRIDGE).buckets.count == 3


def test_jobs_run_concurrently_after_their_dependencies(
    spark, raw, output, monkeypatch
):
    completed_jobs = []

    def stub_job(name: str, barrier: Barrier, *dependencies: str) -> None:
        def job(*_, **__) -> None:
            assert set(dependencies) <= set(completed_jobs)
            barrier.wait(timeout=60)
            spark.range(1).collect()
            completed_jobs.append(name)

        monkeypatch.setattr(shared, name, job)

    upstream_barrier = Barrier(3)
    downstream_barrier = Barrier(2)
    for name in (
        "person_bridge",
        "collection_feature_mart",
        "propensity_score_consolidation",
    ):
        stub_job(name, upstream_barrier)
    stub_job("eligible_offer_panel", downstream_barrier, "person_bridge")
    stub_job(
        "takeup_dashboard_refresh",
        downstream_barrier,
        "person_bridge",
        "propensity_score_consolidation",
    )
    assert (
        count_spark_jobs(spark, lambda: shared_table_refresh(spark, raw, output=output))
        == 5
    )
    assert len(completed_jobs) == 5


def test_parameter_change_invalidates_only_stages_after_its_declaration(spark, store):
    def run_job(day: int, rate: int, **options) -> list[str]:
        built_stages = []
        with Run(store, "job", keep_fresh=True, day=day, **options) as run:
            run.stage("first", lambda: built_stages.append("first") or spark.range(1))
            run.depend_on(rate=rate)
            run.stage(
                "second",
                lambda: built_stages.append("second") or spark.range(1),
                keeps_rows="Conversion",
            )
        return built_stages

    assert run_job(day=1, rate=1) == ["first", "second"]
    assert run_job(day=1, rate=1) == []
    assert run_job(day=1, rate=2) == ["second"]
    assert run_job(day=2, rate=2) == ["first", "second"]
    assert run_job(day=2, rate=2, resume=False) == ["first", "second"]
