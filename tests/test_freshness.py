"""Tests that a stored table is never served after any of its upstream raw tables has changed."""

import pyarrow.parquet as pq
import pytest

from lendloom.defaults import AS_OF_DATE
from lendloom.plans.marts import SCORES_TABLE, SNAPSHOT, Marts, StaleTableError
from lendloom.plans.scores.consolidation import FEEDS
from lendloom.plans.scores.jobs import (
    propensity_score_consolidation,
    propensity_validation_report,
)
from lendloom.plans.takeup.jobs import takeup_dashboard_refresh, takeup_measure_rollup
from lendloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_statement, connect
from tests.probes import stop
from tests.tables import append_to_warehouse, values

TABLES = generate_edge_case_tables(seed=3)


def score(feed: str, customer_id: str) -> dict:
    return {
        "feed": feed,
        "primary_key": f"{customer_id}|A|2025-09-30",
        "scores": 0.5,
        "scores_bin": 5.0,
    }


def load_with_partial_table(raw, table: str) -> None:
    append_to_warehouse(raw, **{**TABLES, table: TABLES[table][::2]})


def load_remaining_rows(raw, table: str) -> None:
    append_to_warehouse(raw, **{table: TABLES[table][1::2]})


def assert_matches_full_rebuild(job, spark, raw, **options) -> None:
    result_df = job(spark, raw, **options)
    assert_matches_statement(
        result_df.columns, result_df.collect(), job.__name__, connect(raw)
    )


def test_fingerprint_changes_when_file_is_added_rewritten_or_removed(spark, raw):
    def get_fingerprint() -> str:
        return Warehouse(spark, raw).fingerprint("propensity_feeds")

    append_to_warehouse(raw, propensity_feeds=[score("new_sept", "01")])
    original = get_fingerprint()
    append_to_warehouse(raw, loan_snapshots=[{"deal_reference": "1"}])
    assert get_fingerprint() == original

    append_to_warehouse(raw, propensity_feeds=[score("new_sept", "02")])
    after_append = get_fingerprint()
    first_file, second_file = sorted((raw / "propensity_feeds.parquet").iterdir())
    pq.write_table(pq.read_table(first_file), second_file)
    assert len({original, after_append, get_fingerprint()}) == 3
    second_file.unlink()
    assert get_fingerprint() == original


def test_stale_scores_are_reconsolidated_from_configured_feeds(spark, raw, output):
    september_feeds = [feed for feed in FEEDS if feed.name == "new_sept"]
    append_to_warehouse(
        raw, propensity_feeds=[score("new_sept", "01"), score("carry_sept", "02")]
    )
    propensity_score_consolidation(spark, raw, output=output, feeds=september_feeds)
    append_to_warehouse(
        raw, propensity_feeds=[score("new_sept", "03"), score("carry_sept", "04")]
    )
    assert values(Marts(spark, raw, output).scores(), "customer_id") == ["01", "03"]


def test_strictly_validated_table_raises_when_stale(spark, raw, output):
    marts = Marts(
        spark,
        append_to_warehouse(raw, propensity_feeds=[score("new_sept", "01")]),
        output=output,
    )
    marts.publish(SCORES_TABLE, marts.scores(), {"strict": True})
    assert values(Marts(spark, raw, output).scores(), "customer_id") == ["01"]
    append_to_warehouse(raw, propensity_feeds=[score("new_sept", "02")])
    with pytest.raises(StaleTableError, match="consolidate them first"):
        Marts(spark, raw, output).scores()


def test_file_arriving_during_build_is_not_marked_as_processed(spark, raw, output):
    marts = Marts(
        spark,
        append_to_warehouse(raw, propensity_feeds=[score("new_sept", "01")]),
        output=output,
    )
    scores_df = marts.scores()
    append_to_warehouse(raw, propensity_feeds=[score("new_sept", "02")])
    marts.publish(SCORES_TABLE, scores_df, {})
    assert values(Marts(spark, raw, output).scores(), "customer_id") == ["01", "02"]


def test_table_without_recorded_inputs_is_treated_as_stale(spark, raw, output, store):
    store.publish(
        SNAPSHOT,
        spark.range(1),
        notes={
            "request": {"data_dir": append_to_warehouse(raw), "as_of": str(AS_OF_DATE)}
        },
    )
    marts = Marts(spark, raw, output)
    assert (
        marts.last_built(SNAPSHOT, as_of=AS_OF_DATE)
        and marts.offers(AS_OF_DATE).isEmpty()
    )
