"""Monthly feature tables with incremental refresh based on source data digests.

A feature month depends only on the source months within its longest window. Their digests are stored with the table,
so the months affected by late, updated or deleted rows can be detected and recomputed automatically.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lendloom.functions.dates import is_in_dates
from lendloom.operators.trailing import TrailingWindows
from lendloom.plans.refresh import source_digest
from lendloom.sources.inventory import Extract, FileInventory
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse

MONTH_COLUMN = "feature_date"


@dataclass(frozen=True)
class FeatureTable:
    """A persisted feature table that ``build`` computes from ``raw_table`` for a given set of months.

    ``extract`` selects the relevant source rows and columns, with each row's month start date as the first column.
    """

    name: str
    raw_table: str
    window_months: Sequence[int]
    extract: Extract
    build: Callable[[DataFrame, Sequence[date]], DataFrame]

    def refresh(
        self,
        store: TableStore,
        warehouse: Warehouse,
        months: Sequence[date],
        keep_fresh: bool,
    ) -> DataFrame:
        """Atomically overwrite the given months and return their features, leaving other months unchanged.

        With ``keep_fresh``, months whose source rows have not changed are skipped. Without it, no file inventory is
        taken and the months are written without digests, so the next run with ``keep_fresh`` rebuilds them.
        """
        windows = TrailingWindows(months, self.window_months)
        current_version = store.current(self.name)
        stored_digests = (
            current_version.notes.get("months", {}) if current_version else {}
        )
        if keep_fresh:
            stale_months, source_df = self._outdated(
                store, warehouse, windows, stored_digests
            )
        else:
            stale_months, source_df = dict.fromkeys(windows.ends), warehouse.table(
                self.raw_table
            )
        if stale_months:
            metadata = {
                "months": stored_digests
                | {end.isoformat(): digest for end, digest in stale_months.items()}
            }
            features = store.publish(
                self.name,
                self.build(source_df, [*stale_months]),
                partition_by=[MONTH_COLUMN],
                only_dates=stale_months,
                notes=metadata,
            )
        else:
            features = store.read_version(current_version)
        return features.filter(is_in_dates(MONTH_COLUMN, windows.ends))

    def _outdated(
        self,
        store: TableStore,
        warehouse: Warehouse,
        windows: TrailingWindows,
        stored_digests: dict[str, str | None],
    ) -> tuple[dict[date, str], DataFrame]:
        """Return the new digest of each stale month and the source rows needed to rebuild those months."""
        extracts = {self.raw_table: self.extract}
        inventory = FileInventory(
            store,
            f"{self.name}_files",
            warehouse,
            extracts,
            rebuild=not any(stored_digests.values()),
        )
        raw_digests = inventory.digests(self.raw_table)
        current_digests = {
            end: source_digest([*map(raw_digests.get, windows.months_behind(end))])
            for end in windows.ends
        }
        stale_months = {
            end: digest
            for end, digest in current_digests.items()
            if stored_digests.get(end.isoformat()) != digest
        }
        return stale_months, inventory.raw_rows(
            self.raw_table,
            {month for end in stale_months for month in windows.months_behind(end)},
        )
