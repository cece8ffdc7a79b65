"""Lineage metadata for stored tables, and multi-stage job runs that can resume after an interruption."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Any, Self

from pyspark.sql import DataFrame

from lendloom.operators.checks import RowCounter
from lendloom.sources.store import TableStore, Version
from lendloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_request_metadata(**parameters: Any) -> dict[str, Any]:
    """Return metadata recording a table's build parameters, so that readers can check whether they can reuse it."""
    return {"request": json.loads(json.dumps(parameters, default=str))}


def matches_request(version: Version | None, **parameters: Any) -> bool:
    """Check whether a stored table was built with the given parameter values."""
    stored_parameters = version.notes.get("request", {}) if version else {}
    return (
        version is not None
        and build_request_metadata(**parameters)["request"].items()
        <= stored_parameters.items()
    )


def is_fresh(version: Version, warehouse: Warehouse) -> bool:
    """Check that a stored table's raw inputs are unchanged. A table without input metadata is treated as stale."""
    changed_inputs = (
        warehouse.changed_since(version.notes["inputs"])
        if "inputs" in version.notes
        else ["its inputs"]
    )
    if changed_inputs:
        log.warning(
            "%s is older than %s and is not used",
            version.path,
            ", ".join(changed_inputs),
        )
    return not changed_inputs


def has_consistent_lineage(versions: Sequence[Version]) -> bool:
    """Check that each stage was built from the exact version that precedes it."""
    return all(
        downstream.notes.get("after") == upstream.path
        for upstream, downstream in pairwise(versions)
    )


class Run:
    """A single run of a job with given parameters, used as a context manager.

    Each stage's metadata records the run ID, the previous stage and the ``warehouse`` tables read so far.
    Restarting an unfinished job with the same parameters resumes the run, reusing the stored stages up to the first
    one whose raw inputs have changed. Once the run has finished, the next start is a new run and rebuilds
    everything, unless ``keep_fresh`` is set, which reuses fresh stages from any run. ``resume=False`` reuses
    nothing and permanently abandons an unfinished run; use it after changing the job's code.
    """

    def __init__(
        self,
        store: TableStore,
        job: str,
        warehouse: Warehouse | None = None,
        *,
        resume: bool = True,
        keep_fresh: bool = False,
        **parameters: Any,
    ):
        self.store = store
        self._keep_fresh = keep_fresh and resume
        self._warehouse = warehouse
        self._request = build_request_metadata(**parameters)
        self._description = json.dumps(parameters, sort_keys=True, default=str)
        run_log_dir = (
            f"_runs/{job}/{hashlib.sha256(self._description.encode()).hexdigest()[:16]}"
        )
        closed_run_count = sum(
            name.isdigit() for name in store.folder.names_in(run_log_dir)
        )
        if not resume:
            closed_run_count += 1
            store.folder.create_text(f"{run_log_dir}/{closed_run_count}", "abandoned")
        self._id = f"{run_log_dir}/{closed_run_count + 1}"
        self._last_stage: Version | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.store.folder.create_text(self._id, self._description)

    def depend_on(self, **parameters: Any) -> None:
        """Add parameters that apply only to later stages, so that changing them does not invalidate earlier ones."""
        self._request = build_request_metadata(**self._request["request"] | parameters)

    def stage(
        self,
        table: str,
        build: Callable[[], DataFrame],
        *,
        keeps_rows: str | None = None,
        **options: Any,
    ) -> DataFrame:
        """Return the stage's table, building and publishing it with ``options`` unless the stored one is reusable.

        Rows are counted as they are written. ``keeps_rows`` names a step that must preserve the row count: if the
        count differs from the previous stage's, the run fails and the table is not published.
        """
        lineage = self._request | {"after": self._last_stage and self._last_stage.path}
        version = self.store.current(table)
        if (
            version
            and lineage.items() <= version.notes.items()
            and self._may_reuse(version)
        ):
            log.info("Reusing stage %s", table)
            df = self.store.read_version(version)
        else:
            row_counter = RowCounter(build())

            def record_row_count(_: DataFrame) -> dict[str, int]:
                if keeps_rows:
                    row_counter.require(self._last_stage.notes["rows"], keeps_rows)
                return {"rows": row_counter.value}

            metadata = lineage | {
                "run": self._id,
                "inputs": self._warehouse.inputs if self._warehouse else {},
            }
            df = self.store.publish(
                table,
                row_counter.rows,
                check=record_row_count,
                notes=metadata,
                **options,
            )
        self._last_stage = self.store.current(table)
        return df

    def _may_reuse(self, stage: Version) -> bool:
        if not (self._keep_fresh or stage.notes["run"] == self._id):
            return False
        return self._warehouse is None or is_fresh(stage, self._warehouse)
