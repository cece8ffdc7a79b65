"""Helpers for comparing a job's output with its reference SQL query, ignoring row order."""

import math
from pathlib import Path

import duckdb

from lendloom.plans.statements import load_statement
from lendloom.sources.schemas import SCHEMAS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database and load each raw table found in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sorted(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
        ]

    return sorted(map(_normalize_value, rows), key=sort_key)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def assert_same_rows(found, wanted) -> None:
    found, wanted = _sorted(found), _sorted(wanted)
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"
    for actual_row, expected_row in zip(found, wanted):
        rows_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_equal, f"\n found {actual_row}\nwanted {expected_row}"


def assert_matches_statement(
    columns: list[str], rows: list, name: str, connection
) -> None:
    cursor = connection.execute(load_statement(name))
    assert columns == [column[0] for column in cursor.description]
    assert_same_rows(rows, cursor.fetchall())
