"""Tests that an incremental refresh overwrites only the affected feature months and matches a full rebuild."""

from datetime import date

import pytest

from lendloom.functions.dates import month_end
from lendloom.plans.deposits.jobs import (
    balance_feature_table,
    transaction_feature_table,
)
from lendloom.plans.journeys.jobs import app_activity_feature_table
from lendloom.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_statement, connect
from tests.probes import last_written_dates, stop, count_writes
from tests.tables import append_to_warehouse, values

BALANCE_TABLE = "balance_features"
MONTHS = [month_end(date(2025, 1, 1), offset) for offset in range(5)]


def balance(day: str, amount: int, **overrides) -> dict:
    defaults = {
        "source_table": "CORE",
        "account_number": "1",
        "customer_id": "01",
        "account_type": "Main",
    }
    return defaults | {"full_date": day, "total_balance": amount} | overrides


def payment(day: str) -> dict:
    return {
        "customer_id": "01",
        "transaction_datetime": day,
        "transaction_status": "SUCCEED",
        "transaction_amount": 5,
    }


def event(day: str) -> dict:
    return {"customer_id": "01", "event_time": day, "session_id": 1}


def compute_yearly_max_balances(
    spark, data_dir, output, months=MONTHS, keep_fresh=True
) -> list:
    features_df = balance_feature_table(
        spark, data_dir, output=output, months=months, keep_fresh=keep_fresh
    )
    yearly_df = features_df.filter("all_types AND window_months = 12")
    return [
        max_balance
        for _, max_balance in values(yearly_df, "feature_date", "balance_max")
    ]


@pytest.mark.parametrize(
    ("job", "raw_table", "table", "row", "late_day"),
    [
        (
            transaction_feature_table,
            "bank_transactions",
            "transaction_features",
            payment,
            "2024-03-01",
        ),
        (
            app_activity_feature_table,
            "app_events",
            "app_activity_features",
            event,
            "2024-09-30 23:59:59",
        ),
    ],
)
def test_late_arriving_row_rewrites_only_affected_months(
    spark, raw, output, store, job, raw_table, table, row, late_day
):
    for day in ("2025-01-15", late_day):
        features_df = job(
            spark,
            append_to_warehouse(raw, **{raw_table: [row(day)]}),
            output=output,
            months=MONTHS,
            keep_fresh=True,
        )
    assert last_written_dates(store, table) == ["2025-01-31", "2025-02-28"]
    assert values(features_df.filter("active_days = 2"), "feature_date") == MONTHS[:2]
    assert set(values(features_df, "feature_date")) == set(MONTHS)


def test_deleted_row_triggers_rewrite_but_irrelevant_rows_and_reload_do_not(
    spark, tmp_path, raw, output, store
):
    old_row = balance("2024-03-31", 90)
    new_row = balance("2025-02-28", 10)
    assert compute_yearly_max_balances(
        spark, append_to_warehouse(raw, account_balances=[old_row, new_row]), output
    ) == [90, 90, 10, 10, 10]
    irrelevant_rows = [
        balance("2025-01-31", 99, source_table="TD"),
        balance("2025-01-15", 99),
        balance("2025-06-30", 99),
    ]
    compute_yearly_max_balances(
        spark, append_to_warehouse(raw, account_balances=irrelevant_rows), output
    )
    compute_yearly_max_balances(
        spark,
        append_to_warehouse(tmp_path / "reloaded", account_balances=[new_row, old_row]),
        output,
    )
    assert count_writes(store, BALANCE_TABLE) == 1

    assert (
        compute_yearly_max_balances(
            spark,
            append_to_warehouse(tmp_path / "corrected", account_balances=[new_row]),
            output,
        )
        == [10] * 4
    )
    assert last_written_dates(store, BALANCE_TABLE) == ["2025-02-28"]


def test_skipped_or_interrupted_months_are_backfilled_on_next_run(
    spark, raw, output, store, monkeypatch
):
    compute_yearly_max_balances(
        spark,
        append_to_warehouse(raw, account_balances=[balance("2025-01-31", 10)]),
        output,
    )
    append_to_warehouse(raw, account_balances=[balance("2025-03-31", 20)])
    assert compute_yearly_max_balances(spark, raw, output, MONTHS[-1:]) == [20]

    original_commit = TableStore._commit
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            TableStore,
            "_commit",
            lambda self, version: (
                stop if "months" in version.notes else original_commit
            )(self, version),
        )
        compute_yearly_max_balances(spark, raw, output)
    assert set(
        values(
            store.read(BALANCE_TABLE).filter("feature_date < '2025-05-01'"),
            "balance_max",
        )
    ) == {10}

    assert compute_yearly_max_balances(spark, raw, output) == [10, 10, 20, 20, 20]
    assert last_written_dates(store, BALANCE_TABLE) == ["2025-03-31", "2025-04-30"]


def test_month_built_without_freshness_tracking_is_rebuilt(
    spark, tmp_path, raw, output
):
    compute_yearly_max_balances(
        spark,
        append_to_warehouse(raw, account_balances=[balance("2025-01-31", 10)]),
        output,
    )
    other_dir = append_to_warehouse(
        tmp_path / "other", account_balances=[balance("2025-01-31", 70)]
    )
    assert compute_yearly_max_balances(
        spark, other_dir, output, MONTHS[:1], keep_fresh=False
    ) == [70]
    assert compute_yearly_max_balances(spark, raw, output) == [10] * 5


@pytest.mark.parametrize(
    ("job", "raw_table", "time"),
    [
        (transaction_feature_table, "bank_transactions", "transaction_datetime"),
        (balance_feature_table, "account_balances", "full_date"),
        (app_activity_feature_table, "app_events", "event_time"),
    ],
)
def test_table_matches_reference_sql_after_late_arriving_data(
    spark, raw, output, job, raw_table, time
):
    rows = sorted(
        generate_edge_case_tables(seed=5)[raw_table], key=lambda row: str(row[time])
    )
    late_indices = set(range(len(rows) * 2 // 3, len(rows), 2))
    for is_late in (False, True):
        append_to_warehouse(
            raw,
            **{
                raw_table: [
                    row
                    for index, row in enumerate(rows)
                    if (index in late_indices) == is_late
                ]
            }
        )
        features_df = job(spark, raw, output=output, keep_fresh=True)
    assert_matches_statement(
        features_df.columns, features_df.collect(), job.__name__, connect(raw)
    )


def test_empty_input_produces_no_features(spark, raw, output):
    assert compute_yearly_max_balances(spark, append_to_warehouse(raw), output) == []
