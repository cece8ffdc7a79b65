"""A merge-on-read table sink for streaming upserts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lendloom.operators.ranking import first_per_key
from lendloom.operators.reshape import union_all
from lendloom.sources.store import TableStore


@contextmanager
def running(
    totals: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None = None,
) -> Iterator[StreamingQuery]:
    """Start a streaming query from the table's checkpoint and stop it on exit.

    The query terminates after processing the available data, unless ``every`` sets a trigger interval.
    """
    query = (
        totals.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder.path}/_checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(write_batch)
        .start()
    )
    try:
        yield query
    finally:
        query.stop()


class LiveTable:
    """A table that writes each batch as a delta of changed rows and resolves the latest row per key on read.

    After ``compact_after`` deltas, the table is compacted into a full snapshot to keep reads cheap.
    """

    def __init__(
        self, store: TableStore, name: str, keys: Sequence[str], compact_after: int = 20
    ):
        self.store = store
        self.name = name
        self.keys = keys
        self.compact_after = compact_after

    def exists(self) -> bool:
        return self.store.current(self.name) is not None

    def read(self) -> DataFrame:
        return self._newest(self._parts())

    def upsert(self, updates: DataFrame) -> None:
        versions = self._parts()
        if 0 < len(versions) <= self.compact_after:
            self.store.publish(self.name, updates, changes_only=True)
        else:
            self.store.publish(self.name, self._newest([updates, *versions]))

    def follow(self, totals: DataFrame, every: str | None = None) -> DataFrame:
        """Upsert the updates from a streaming aggregation and return the table when the query terminates.

        The query terminates after processing the available data, unless ``every`` sets a trigger interval
        (such as '1 minute'). The checkpoint stores both the aggregation state and the source offsets. Rows
        contain totals rather than increments, so replaying a batch is idempotent and never double-counts.
        """
        with running(
            totals,
            self.store,
            self.name,
            lambda updates, _: self.upsert(updates),
            "update",
            every,
        ) as query:
            query.awaitTermination()
        if not self.exists():
            self.upsert(self.store.spark.createDataFrame([], totals.schema))
        return self.read()

    def _parts(self) -> list[DataFrame]:
        return [
            self.store.read_version(version) for version in self.store.in_use(self.name)
        ]

    def _newest(self, versions_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(versions_newest_first) == 1:
            return versions_newest_first[0]
        combined = union_all(
            df.withColumn("_age", lit(age))
            for age, df in enumerate(versions_newest_first)
        )
        return first_per_key(combined, self.keys, ["_age"]).drop("_age")
