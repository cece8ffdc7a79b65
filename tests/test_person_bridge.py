"""Tests for the stored bridge: joins must match the raw tables without shuffling or sorting the customers."""

import re

import pytest

from lendloom.catalog import get_all_jobs
from lendloom.plans.marts import BRIDGE, Marts
from lendloom.sources.store import TableStore
from tests.compare import connect
from tests.tables import append_to_warehouse, values

JOBS = get_all_jobs()


def get_operators_before_join(plan: str) -> list[set[str]]:
    """Return the plan operators between each scan of the bridge table and its nearest ancestor join."""
    lines = [
        re.match(r"([ :+-]*)(\w*)(.*)", line).groups() for line in plan.splitlines()
    ]
    operators_per_scan = []
    for index, (indent, _, details) in enumerate(lines):
        if f"/{BRIDGE}/" in details:
            depth, operators = len(indent), set()
            for outer_indent, operator, _ in reversed(lines[:index]):
                if len(outer_indent) < depth:
                    if operator.endswith("Join"):
                        break
                    depth = len(outer_indent)
                    operators.add(operator)
            operators_per_scan.append(operators)
    return operators_per_scan


@pytest.fixture(scope="module")
def marts(spark, awkward_dir, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("bridge"))
    JOBS["person_bridge"](spark, awkward_dir, output=output)
    return output


def test_writes_one_file_per_bucket_and_leaves_catalog_unchanged(spark, marts):
    assert len(TableStore(spark, marts).read(BRIDGE).inputFiles()) == 8
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_new_customers_invalidate_stored_bridge(spark, raw, output):
    def customer_row(customer_id: str) -> dict:
        return {
            "business_date": "2025-01-31",
            "customer_id": customer_id,
            "customer_source": "LFS",
        }

    JOBS["person_bridge"](
        spark,
        append_to_warehouse(raw, customer_snapshots=[customer_row("01")]),
        output=output,
        buckets=2,
    )
    append_to_warehouse(raw, customer_snapshots=[customer_row("02")])
    assert values(Marts(spark, raw, output).customers(), "customer_id") == ["01", "02"]
