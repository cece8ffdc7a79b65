"""Tests for jobs that persist tables: reruns, resuming after an interruption, and late-arriving data."""

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lendloom.defaults import AS_OF_DATE
from lendloom.operators.checks import DataQualityError
from lendloom.plans.contacts import monitor
from lendloom.plans.contacts.jobs import contact_daily_monitor
from lendloom.plans.deposits.jobs import fx_rates_daily, transaction_feature_table
from lendloom.plans.journeys import marketing
from lendloom.plans.journeys.jobs import journey_channel_mart
from lendloom.plans.offers import current
from lendloom.plans.offers.jobs import offer_base_snapshot, offer_current_upsert
from lendloom.plans.runs import Run
from lendloom.plans.takeup import stages
from lendloom.plans.takeup.jobs import (
    takeup_dashboard_refresh,
    takeup_stage_reconciliation,
)
from lendloom.sources.store import NULL_PARTITION
from lendloom.sources.warehouse import Warehouse
from tests.compare import assert_matches_statement, connect
from tests.probes import (
    count_spark_jobs,
    last_written_dates,
    physical_plan,
    stop,
    count_writes,
)
from tests.tables import append_to_warehouse, make_df, values


def test_run_resumes_only_if_incomplete_and_parameters_match(spark, store):
    built_stages = []

    def run_job(fail: bool, **options):
        with Run(store, "job", **options) as run:
            run.stage("first", lambda: built_stages.append("first") or spark.range(1))
            run.stage(
                "second",
                (
                    stop
                    if fail
                    else lambda: built_stages.append("second") or spark.range(1)
                ),
            )

    def interrupt_and_rerun(**options) -> list[str]:
        with pytest.raises(InterruptedError):
            run_job(fail=True, day=1)
        built_stages.clear()
        run_job(fail=False, **options)
        return built_stages

    assert interrupt_and_rerun(day=1) == ["second"]
    run_job(fail=False, day=1)
    assert built_stages == ["second", "first", "second"]
    assert interrupt_and_rerun(day=2) == ["first", "second"]
    assert interrupt_and_rerun(day=1, resume=False) == ["first", "second"]


@pytest.mark.parametrize("finished_after_restart", [0, 1])
def test_forced_restart_invalidates_previously_completed_stages(
    spark, store, finished_after_restart
):
    def run_job(
        value: int, stages_to_complete: int = 3, resume: bool = True
    ) -> list[int]:
        with Run(store, "job", resume=resume) as run:
            builders = [lambda: spark.range(value, value + 1)] * stages_to_complete + [
                stop
            ]
            return [
                run.stage(name, build).first().id
                for name, build in zip(("first", "second", "third"), builders)
            ]

    with pytest.raises(InterruptedError):
        run_job(1, stages_to_complete=2)
    with pytest.raises(InterruptedError):
        run_job(2, stages_to_complete=finished_after_restart, resume=False)
    assert run_job(2) == [2, 2, 2]


def test_dashboard_refresh_fails_when_stage_duplicates_offers(
    spark, awkward_dir, output, store, monkeypatch
):
    monkeypatch.setattr(
        stages, "with_campaign", lambda offers_df, _: offers_df.union(offers_df)
    )
    with pytest.raises(DataQualityError, match="Campaign attribution"):
        takeup_dashboard_refresh(spark, awkward_dir, output=output)
    assert store.current("offer_campaigns") is None


def test_row_count_check_adds_no_spark_job_even_after_resume(spark, store):
    with pytest.raises(InterruptedError), Run(store, "job") as run:
        run.stage("first", lambda: spark.range(0, 1000, numPartitions=4))
        run.stage("second", stop)
    with Run(store, "job") as run:
        first_df = run.stage("first", stop)
        assert (
            count_spark_jobs(
                spark,
                lambda: run.stage("second", lambda: first_df, keeps_rows="Copying"),
            )
            == 1
        )
        for df, row_count in [
            (first_df.filter("id > 0"), 999),
            (first_df.filter("false"), 0),
        ]:
            with pytest.raises(
                DataQualityError,
                match=f"Filtering gave {row_count} rows instead of 1000",
            ):
                run.stage("third", lambda df=df: df, keeps_rows="Filtering")
    assert store.current("third") is None


def test_reconciliation_counts_rows_in_persisted_stages(spark, raw, output, store):
    offers_df = make_df(
        spark,
        "business_date date, customer_id string",
        [("2025-01-31", "01"), ("2025-01-31", "02")],
    )
    filtered_df = offers_df.filter("customer_id = '01'")
    with Run(
        store, "refresh", data_dir=append_to_warehouse(raw), as_of=AS_OF_DATE
    ) as run:
        for table, df in zip(
            stages.TABLES,
            [offers_df, filtered_df, filtered_df.union(filtered_df).union(filtered_df)],
        ):
            run.stage(table, lambda df=df: df)
    result_df = takeup_stage_reconciliation(spark, raw, output=output)
    assert values(result_df) == [(date(2025, 1, 31), 2, 1, 3, 2, 1, 1, 1, False)]

    offer_base_snapshot(spark, raw, output=output)
    assert takeup_stage_reconciliation(spark, raw, output=output).isEmpty()


def test_reconciliation_rebuilds_stages_when_as_of_date_changes(
    spark, awkward_dir, output
):
    earlier_df = takeup_stage_reconciliation(
        spark, awkward_dir, output=output, as_of=FEBRUARY
    )
    assert max(values(earlier_df, "business_date")) == FEBRUARY
    later_df = takeup_stage_reconciliation(spark, awkward_dir, output=output)
    assert_matches_statement(
        later_df.columns,
        later_df.collect(),
        "takeup_stage_reconciliation",
        connect(awkward_dir),
    )


def test_journey_mart_reuses_completed_stage_on_resume(
    spark, awkward_dir, output, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(marketing, "touch_counters", stop)
        journey_channel_mart(spark, awkward_dir, output=output)
    assert store.current("journey_channel_mart") is None
    mart_df = journey_channel_mart(spark, awkward_dir, output=output)
    assert (
        count_writes(store, "offer_journeys")
        == count_writes(store, "offer_touches")
        == 1
    )
    assert_matches_statement(
        mart_df.columns, mart_df.collect(), "journey_channel_mart", connect(awkward_dir)
    )


OFFER_HISTORY = [
    {"business_date": "2025-01-31", "loan_offer_id": "A", "offer_status": "ENABLED"},
    {"business_date": "2025-01-31", "loan_offer_id": "B", "offer_status": "ENABLED"},
    {"business_date": "2025-02-28", "loan_offer_id": "B", "offer_status": "EXPIRED"},
    {"business_date": "2025-03-31", "loan_offer_id": "A"},
    {"business_date": "2025-03-31", "loan_offer_id": "A"},
]
JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)
EXPECTED_OFFER_STATE = [
    ("A", None, JANUARY, MARCH, True),
    ("B", "EXPIRED", JANUARY, FEBRUARY, False),
]


def get_offer_state(df) -> list:
    return values(
        df, "loan_offer_id", "offer_status", "first_seen", "last_seen", "is_current"
    )


def test_offer_upsert_is_idempotent_and_order_independent(spark, raw, store):
    offers_df = Warehouse(
        spark, append_to_warehouse(raw, offer_snapshots=OFFER_HISTORY)
    ).offers
    for day in (FEBRUARY, MARCH, JANUARY, FEBRUARY):
        state_df = current.upsert_dates(store, offers_df, [day])
    assert get_offer_state(state_df) == EXPECTED_OFFER_STATE


def test_offer_upsert_loads_only_new_dates(spark, raw, output, store):
    offer_current_upsert(
        spark,
        append_to_warehouse(raw, offer_snapshots=OFFER_HISTORY[2:3]),
        output=output,
    )
    append_to_warehouse(raw, offer_snapshots=OFFER_HISTORY[:2] + OFFER_HISTORY[3:])
    for _ in range(2):
        assert (
            get_offer_state(offer_current_upsert(spark, raw, output=output))
            == EXPECTED_OFFER_STATE
        )
        assert count_writes(store, current.TABLE) == 3


def test_inactive_offers_are_rewritten_only_if_they_reappear(spark, raw, output, store):
    def load_snapshot(day: date, offer_ids: str) -> list[str]:
        rows = [
            {"business_date": day, "loan_offer_id": offer_id} for offer_id in offer_ids
        ]
        offer_current_upsert(
            spark, append_to_warehouse(raw, offer_snapshots=rows), output=output
        )
        return [
            partition_date[5:]
            for partition_date in last_written_dates(store, current.TABLE)
        ]

    assert load_snapshot(JANUARY, "ABC") == ["01-31"]
    assert load_snapshot(FEBRUARY, "CD") == ["01-31", "02-28"]
    assert load_snapshot(MARCH, "CD") == ["03-31"]
    assert load_snapshot(date(2025, 4, 30), "A") == ["01-31", "03-31", "04-30"]
    assert values(
        store.read(current.TABLE).filter("is_current"), "loan_offer_id", "first_seen"
    ) == [("A", JANUARY)]


def test_monitor_recomputes_only_partitions_with_late_arriving_calls(
    spark, raw, output, store, monkeypatch
):
    def make_call(call_date, business_date):
        return {
            "call_date": call_date,
            "business_date": business_date,
            "card_no": "1",
            "status": "Pickup",
        }

    calls = [
        make_call("2025-01-31", "2025-01-31"),
        make_call("2025-02-28", "2025-02-28"),
        make_call("", "2025-02-28"),
    ]
    contact_daily_monitor(
        spark, append_to_warehouse(raw, collection_calls=calls), output=output
    )

    input_dfs, aggregate = [], monitor.daily_activity
    monkeypatch.setattr(
        monitor, "daily_activity", lambda df: input_dfs.append(df) or aggregate(df)
    )
    append_to_warehouse(
        raw, collection_calls=[make_call("2025-01-31", "2025-06-01")] * 2
    )
    contact_daily_monitor(spark, raw, output=output)
    assert last_written_dates(store, "contact_daily_monitor") == ["2025-01-31"]

    append_to_warehouse(raw, collection_calls=[make_call(None, "2025-06-01")])
    for _ in range(2):
        result_df = contact_daily_monitor(spark, raw, output=output)
        assert values(result_df, "activity_date", "activities") == [
            (None, 2),
            (JANUARY, 3),
            (FEBRUARY, 1),
        ]
        assert last_written_dates(store, "contact_daily_monitor") == [NULL_PARTITION]
    assert [values(df, "activity_date") for df in input_dfs] == [
        [JANUARY] * 3,
        [None, None],
    ]
    assert "EqualTo(call_date,2025-01-31)" in physical_plan(input_dfs[0])
    assert values(store.read("contact_log_freshness")) == [
        ("Collection_Call", FEBRUARY)
    ]


def test_monitor_handles_modified_and_deleted_files_after_interruption(
    spark, raw, tmp_path, output, store, monkeypatch
):
    def make_notification(created_at, status):
        reminder = {
            "notification_code": "DL_Repayment_Reminder",
            "deep_link": "accountId=1",
        }
        return {**reminder, "created_at": created_at, "notification_status": status}

    for created_at in ("2025-01-31 23:59", "2025-02-28", "2025-03-31"):
        append_to_warehouse(
            raw, notifications=[make_notification(created_at, "UNREAD")]
        )
    contact_daily_monitor(spark, raw, output=output)

    append_to_warehouse(
        tmp_path, notifications=[make_notification("2025-01-31 23:59", "READ")]
    )
    january_file, february_file, _ = sorted((raw / "notifications.parquet").iterdir())
    pq.write_table(pq.read_table(tmp_path / "notifications.parquet"), january_file)
    february_file.unlink()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monitor, "daily_activity", stop)
        contact_daily_monitor(spark, raw, output=output)
    assert values(store.read("contact_daily_monitor"), "status") == ["UNREAD"] * 3

    plans, aggregate = [], monitor.daily_activity
    monkeypatch.setattr(
        monitor,
        "daily_activity",
        lambda df: plans.append(physical_plan(df)) or aggregate(df),
    )
    result_df = contact_daily_monitor(spark, raw, output=output)
    assert values(result_df, "activity_date", "status", "answered") == [
        (JANUARY, "READ", 1),
        (MARCH, "UNREAD", 0),
    ]
    assert re.search(r"PushedFilters: .*LessThan\(created_at,2025-02-01", plans[0])


def test_feature_table_overwrites_only_requested_month_partitions(
    spark, raw, output, store
):
    payment = {
        "customer_id": "01",
        "transaction_status": "SUCCEED",
        "transaction_datetime": "2025-01-15",
    }
    transaction_feature_table(
        spark,
        append_to_warehouse(raw, bank_transactions=[payment]),
        output=output,
        months=[JANUARY, MARCH],
    )
    transaction_feature_table(
        spark,
        append_to_warehouse(raw, bank_transactions=[payment]),
        output=output,
        months=[MARCH, MARCH],
    )
    stored_rows = values(
        store.read("transaction_features"), "feature_date", "transactions"
    )
    assert stored_rows == [(JANUARY, 1)] * 4 + [(MARCH, 2)] * 3
    assert last_written_dates(store, "transaction_features") == ["2025-03-31"]


def test_fx_rate_refresh_overwrites_recent_days_and_backfills_gaps(spark, raw, output):
    def refresh(as_of, *days):
        payments = [
            {
                "transaction_datetime": day,
                "foreign_currency": "USD",
                "exchange_rate": 16_000,
            }
            for day in days
        ]
        rates_df = fx_rates_daily(
            spark,
            append_to_warehouse(raw, bank_transactions=payments),
            output=output,
            as_of=as_of,
        )
        assert set(values(rates_df, "min_rate")) == {Decimal(16_000)}
        return [
            (str(day), count)
            for day, count in values(rates_df, "rate_date", "transaction_count")
        ]

    assert refresh(MARCH, "2025-03-01", "2025-03-02") == [
        ("2025-03-01", 1),
        ("2025-03-02", 1),
    ]
    assert refresh(MARCH, "2025-03-01", "2025-03-02") == [
        ("2025-03-01", 1),
        ("2025-03-02", 2),
    ]
    counts_after_gap = refresh(date(2025, 9, 1), "2025-03-20", "2025-04-05")
    assert counts_after_gap[1:] == [
        ("2025-03-02", 2),
        ("2025-03-20", 1),
        ("2025-04-05", 1),
    ]
