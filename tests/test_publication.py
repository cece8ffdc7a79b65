"""Tests for incremental publication of the offer tables: each batch overwrites only the date partitions it can affect."""

import random
from datetime import date

import pytest

from lendloom.functions.dates import month_end
from lendloom.plans.publication import offers
from lendloom.plans.publication.jobs import offer_mart_publication
from lendloom.plans.publication.offers import (
    DEMOGRAPHICS,
    ENRICHED,
    INPUTS,
    SCORES,
    SNAPSHOT,
    TABLES,
)
from lendloom.sources.namespace import Namespace
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_statement, connect
from tests.probes import count_files_read, last_written_dates, stop, count_writes
from tests.tables import append_to_warehouse, register_tables, values

MONTH_ENDS = [month_end(date(2025, month, 1)).isoformat() for month in range(1, 8)]


def offer(day: str, customer: str = "01") -> dict:
    terms = {
        "offer_status": "ENABLED",
        "product_code": "DL09",
        "created_at": "2024-12-05",
        "expires_at": "2026-12-05",
    }
    return {
        "business_date": day,
        "loan_offer_id": customer,
        "customer_id": customer,
        **terms,
    }


def customer(day: str, name: str = "01") -> dict:
    return {"business_date": day, "customer_id": name, "date_of_birth": "2000-06-01"}


def make_whitelist_record(day: str) -> dict:
    passed_fields = {
        "waterfall_failure_step": "99. Passed Underwriting Waterfall",
        "flag_offer_upload": "Yes",
    }
    return {"business_date": day, "feed": "BAU", "customer_id": "01", **passed_fields}


class PublicationFixture:
    """Published offer tables seeded with one customer's offer at seven month-ends."""

    def __init__(self, spark, raw):
        self.spark = spark
        self.raw = raw
        self.target = Namespace(spark)
        append_to_warehouse(
            raw,
            offer_snapshots=map(offer, MONTH_ENDS),
            customer_snapshots=map(customer, MONTH_ENDS),
        )
        self.source = register_tables(spark, raw)
        self.run()

    def run(self, **options) -> dict[str, list[str]]:
        """Run the publication job and return the date partitions written for each updated table."""
        store = self.target.store
        writes_before = {table: count_writes(store, table) for table in TABLES}
        offer_mart_publication(
            self.spark, self.source, target=self.target.name, **options
        )
        return {
            table: last_written_dates(store, table)
            for table in TABLES
            if count_writes(store, table) > writes_before[table]
        }

    def by_date(self, column: str, table: str = ENRICHED) -> list:
        return [
            value
            for _, value in values(
                self.spark.table(f"{self.target.name}.{table}"), "business_date", column
            )
        ]


@pytest.fixture
def published(spark, raw) -> PublicationFixture:
    return PublicationFixture(spark, raw)


def test_late_arriving_whitelists_and_scores_overwrite_only_affected_partitions(
    spark, published, raw
):
    assert published.run() == {}
    assert (
        count_files_read(
            spark.table(f"{published.target.name}.{ENRICHED}").filter(
                "business_date = '2025-03-31'"
            )
        )
        == 1
    )

    append_to_warehouse(raw, whitelist_history=[make_whitelist_record("2025-04-10")])
    assert published.run() == {ENRICHED: MONTH_ENDS[2:6]}
    assert published.by_date("campaign_segment") == ["Open Market"] * 2 + [
        "BAU"
    ] * 4 + ["Open Market"]

    score = {
        "feed": "carry_oot",
        "split_tagging": "oot",
        "primary_key": "01|A|2025-06-15",
        "scores_bin": 7.0,
    }
    append_to_warehouse(
        raw,
        propensity_feeds=[
            score,
            {**score, "feed": "retired_dev", "primary_key": "01|A|2025-01-31"},
        ],
    )
    assert published.run() == {SCORES: ["2025-06-15"], ENRICHED: ["2025-06-30"]}
    assert published.by_date("propensity_score_bin") == [None] * 5 + [7, None]
    assert published.by_date("campaign_segment")[5] == "BAU"

    max((raw / "whitelist_history.parquet").iterdir()).unlink()
    assert published.run() == {ENRICHED: MONTH_ENDS[2:6]}
    assert published.by_date("campaign_segment") == ["Open Market"] * 7


def test_advancing_as_of_date_refreshes_affected_partitions(published, raw):
    days = ["2025-08-10", "2025-08-11"]
    append_to_warehouse(
        raw, offer_snapshots=map(offer, days), customer_snapshots=map(customer, days)
    )
    for day in days:
        assert published.run(as_of=date.fromisoformat(day)) == dict.fromkeys(
            [SNAPSHOT, DEMOGRAPHICS, ENRICHED], [day]
        )
        assert list(map(str, published.by_date("business_date"))) == [*MONTH_ENDS, day]
    assert set(published.by_date("age_tier")) == {"21-25"}
    assert published.run(as_of=date(2026, 1, 1)) == {
        SNAPSHOT: [],
        DEMOGRAPHICS: MONTH_ENDS,
        ENRICHED: MONTH_ENDS,
    }
    assert published.by_date("age_tier") == ["26-30"] * 7


@pytest.mark.parametrize(
    "stopped_at", [(offers, "with_campaign"), (Namespace, "_point_partitions")]
)
def test_interrupted_run_leaves_tables_readable_and_next_run_resumes(
    published, raw, monkeypatch, stopped_at
):
    append_to_warehouse(
        raw,
        offer_snapshots=[offer("2025-07-31", "02")],
        customer_snapshots=[customer("2025-07-31", "02")],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*stopped_at, stop)
        published.run()
    assert published.by_date("customer_id") == ["01"] * 7

    written_dates = published.run()
    assert SNAPSHOT not in written_dates and written_dates[ENRICHED] == ["2025-07-31"]
    for table in (SNAPSHOT, DEMOGRAPHICS, ENRICHED):
        assert published.by_date("customer_id", table) == ["01"] * 7 + ["02"]


def test_incremental_batches_match_full_refresh(spark, raw):
    tables = generate_edge_case_tables(seed=4)
    rng = random.Random(4)
    target = Namespace(spark)
    source = register_tables(spark, append_to_warehouse(raw))
    batch_ids = {
        table: rng.choices(range(3), [70, 29.7, 0.3], k=len(tables[table]))
        for table in INPUTS
    }
    assert offer_mart_publication(spark, source, target=target.name).isEmpty()
    for batch in range(3):
        append_to_warehouse(
            raw,
            **{
                name: [
                    row
                    for row, batch_id in zip(tables[name], batch_ids[name])
                    if batch_id == batch
                ]
                for name in INPUTS
            },
        )
        result = offer_mart_publication(spark, source, target=target.name)
    assert_matches_statement(
        result.columns, result.collect(), "offer_mart_publication", connect(raw)
    )
