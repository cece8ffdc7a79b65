"""Load the independent DuckDB reference queries that compute each job's default-date output from the raw tables.

Each statement is named after its job and stored in the adjacent ``sql`` directory. A header line such as
``-- uses: offer_base_snapshot`` declares the other statements that it reads as tables.
"""

from functools import cache
from pathlib import Path

USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].glob("**/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies inlined as CTEs, so it needs only the raw tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8").strip()
        if sql.startswith(USES_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
