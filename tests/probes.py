"""Test helpers for inspecting Spark execution and table store writes, and for injecting failures."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendloom.sources.store import TableStore


def stop(*_, **__):
    raise InterruptedError


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_writes(store: TableStore, table: str) -> int:
    return len(list(store.history(table)))


def last_written_dates(store: TableStore, table: str) -> list[str]:
    """Return the partition dates written by the table's latest version, excluding inherited partitions."""
    version = store.current(table)
    return sorted(
        name.partition("=")[2]
        for name, path in version.partitions.items()
        if path.startswith(version.path)
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def count_files_read(df: DataFrame) -> int:
    """Execute a simple filtered scan and return the number of files it reads."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()
