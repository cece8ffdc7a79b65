"""Tests that feature tables bound the rows per task and do not aggregate after exploding rows into trailing windows."""

import re
from datetime import date

import pytest

from lendloom.operators import trailing
from lendloom.plans.deposits.balance_features import balance_features
from lendloom.plans.deposits.features import transaction_features
from lendloom.plans.journeys.activity import activity_features
from tests.probes import physical_plan
from tests.tables import make_df

MARCH_END = date(2025, 3, 31)

# Maps each raw table to its feature builder and a sample row that passes the builder's filters.
CASES = {
    "account_balances": (
        balance_features,
        {"source_table": "CORE", "full_date": "2025-03-31", "total_balance": 1},
    ),
    "bank_transactions": (
        transaction_features,
        {
            "transaction_status": "SUCCEED",
            "transaction_datetime": "2025-03-01",
            "transaction_amount": 1,
        },
    ),
    "app_events": (activity_features, {"event_time": "2025-03-01", "session_id": 1}),
}


def build_features_for_customers(spark, table: str, num_customers: int):
    build_features, row = CASES[table]
    return build_features(
        make_df(
            spark,
            table,
            [row | {"customer_id": str(index)} for index in range(num_customers)],
        ),
        [MARCH_END],
    )


@pytest.mark.parametrize("table", CASES)
def test_no_aggregate_sort_join_or_shuffle_after_window_explode(spark, table):
    plan = physical_plan(build_features_for_customers(spark, table, 2), "simple")
    plan_after_explode = plan[
        : re.search(r"Generate inline.*window_months#", plan).start()
    ]
    assert not re.search("Aggregate|Sort |Window |Join|Exchange", plan_after_explode)


@pytest.mark.parametrize("table", CASES)
def test_partition_count_scales_with_row_count(spark, monkeypatch, table):
    monkeypatch.setattr(trailing, "ROWS_PER_TASK", 5)
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions in (parallelism, 3 * parallelism):
        assert (
            build_features_for_customers(
                spark, table, 5 * num_partitions
            ).rdd.getNumPartitions()
            == num_partitions
        )
