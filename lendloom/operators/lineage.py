"""Materialise DataFrames to shared storage, so they are computed once and survive executor loss."""

from collections.abc import Callable, Iterable
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame

from lendloom.sources.files import TemporaryFolder

_intermediate_tables: ContextVar[list[TemporaryFolder]] = ContextVar(
    "intermediate_tables"
)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared storage and read it back, truncating its lineage.

    Unlike ``checkpoint()``, this gives Spark accurate size statistics. A checkpoint inherits a size estimate
    that every join multiplies, and in a loop that number soon becomes too large for query planning.
    """
    temp_dir = TemporaryFolder(df.sparkSession)
    _intermediate_tables.get([]).append(temp_dir)
    path = f"{temp_dir.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_only_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``build``, then delete the intermediate tables it materialised."""
    df, temp_dirs = _track_intermediate_tables(build)
    result_df = materialise(df)
    for temp_dir in temp_dirs:
        temp_dir.remove()
    return result_df


def write_and_drop_intermediates(write_fn: Callable[[], DataFrame]) -> DataFrame:
    """Return the result of ``write_fn``, which must persist its own output, and delete its intermediate tables."""
    result_df, temp_dirs = _track_intermediate_tables(write_fn)
    for temp_dir in temp_dirs:
        temp_dir.remove()
    return result_df


def materialise_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materialising each result and deleting the previous one once it is superseded."""
    previous_dirs: list[TemporaryFolder] = []
    for step in steps:
        df, temp_dirs = _track_intermediate_tables(
            partial(materialise_only_result, partial(step, df))
        )
        for temp_dir in previous_dirs:
            temp_dir.remove()
        previous_dirs = temp_dirs
    return df


def _track_intermediate_tables(
    build: Callable[[], DataFrame],
) -> tuple[DataFrame, list[TemporaryFolder]]:
    temp_dirs: list[TemporaryFolder] = []
    token = _intermediate_tables.set(temp_dirs)
    try:
        return build(), temp_dirs
    finally:
        _intermediate_tables.reset(token)
