"""Data marts that are built once and shared across reports."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendloom.plans.campaigns.attribution import with_campaign
from lendloom.plans.campaigns.whitelists import build_daily_segments
from lendloom.plans.eligibility.bridge import (
    PersonLink,
    link_by_bridge,
    link_by_national_id,
)
from lendloom.plans.eligibility.panel import BATCH_REPAIRS, build_eligible_offers
from lendloom.plans.offers.rules import TakeupWindow
from lendloom.plans.offers.snapshot import build_base_snapshot, with_demographics
from lendloom.plans.runs import Run, matches_request, is_fresh, build_request_metadata
from lendloom.plans.scores.consolidation import FEEDS, ScoreFeed, unified_scores
from lendloom.sources.store import TableStore, Version
from lendloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SNAPSHOT = "offer_snapshot"
DEMOGRAPHICS = "offer_demographics"
CAMPAIGNS = "offer_campaigns"
SCORES_TABLE = "propensity_scores"
BRIDGE = "person_bridge"
PANEL = "eligible_offer_panel"

DATE_PARTITION_COLUMNS = ["business_date"]
PANEL_PARAMS = {"repairs": BATCH_REPAIRS, "window": TakeupWindow.INCLUSIVE}


class StaleTableError(RuntimeError):
    """Raised when a stored table is stale and may only be rebuilt by the job that validates it."""


class Marts:
    """Read shared tables from ``location``, falling back to computing them from the raw tables.

    A stored table is reused only if it was built with the same parameters from the same raw tables, and no input
    file has been added, rewritten or removed since. Tables published to ``output`` record their parameters and inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        location: str | None = None,
        *,
        output: str | None = None,
    ):
        self.warehouse = Warehouse(spark, data_dir, track_inputs=output is not None)
        self._stored = TableStore(spark, location) if location else None
        self._output = output

    @cached_property
    def store(self) -> TableStore:
        """The table store for this job's output."""
        return TableStore(self.warehouse.spark, self._output)

    def publish(
        self, table: str, rows: DataFrame, request: Mapping[str, Any], **options: Any
    ) -> DataFrame:
        """Publish a table, recording the ``request`` parameters and warehouse inputs it was built from."""
        metadata = build_request_metadata(data_dir=self.warehouse.root, **request) | {
            "inputs": self.warehouse.inputs
        }
        return self.store.publish(table, rows, notes=metadata, **options)

    def run(self, job: str, **options: Any) -> Run:
        return Run(
            self.store, job, self.warehouse, data_dir=self.warehouse.root, **options
        )

    def last_built(self, table: str, **parameters: Any) -> Version | None:
        """Return the current table version if it matches the request parameters, even if it is stale."""
        table_version = self._stored.current(table) if self._stored else None
        if table_version and not matches_request(
            table_version, data_dir=self.warehouse.root, **parameters
        ):
            log.warning(
                "%s was built for another request and is not used", table_version.path
            )
            return None
        return table_version

    def version(self, table: str, **parameters: Any) -> Version | None:
        """Return the current table version if it matches the request parameters and is fresh."""
        table_version = self.last_built(table, **parameters)
        return (
            table_version
            if table_version and is_fresh(table_version, self.warehouse)
            else None
        )

    def stored_or(
        self, table: str, build: Callable[[], DataFrame], **parameters: Any
    ) -> DataFrame:
        table_version = self.version(table, **parameters)
        return self._stored.read_version(table_version) if table_version else build()

    def scores(self, iterations: Collection[str] = ()) -> DataFrame:
        """Return the score table. If model ``iterations`` are given, other iterations may be omitted.

        After a new delivery, the scores are recomputed as the union of the stored table's configured feeds. If that
        table was strictly validated, raise ``StaleTableError`` instead, since the new delivery is unvalidated.
        """

        def build() -> DataFrame:
            feeds, strict = self.score_settings()
            if strict:
                stale_version = self.last_built(SCORES_TABLE)
                raise StaleTableError(
                    f"Scores have arrived since {stale_version.path}; consolidate them first"
                )
            requested_feeds = [
                feed for feed in feeds if feed.model_iteration in iterations
            ]
            return unified_scores(self.warehouse.score_feeds, requested_feeds or feeds)

        return self.stored_or(SCORES_TABLE, build)

    def score_settings(self) -> tuple[Sequence[ScoreFeed], bool]:
        """Return the stored score table's configured feeds and its strict validation flag."""
        table_version = self.last_built(SCORES_TABLE)
        request = table_version.notes["request"] if table_version else {}
        feeds = (
            [ScoreFeed(*feed) for feed in request["feeds"]]
            if "feeds" in request
            else FEEDS
        )
        return feeds, request.get("strict", False)

    def scored_request(self, as_of: date) -> dict[str, Any]:
        """Return request parameters that invalidate a downstream table when the score table is replaced."""
        scores_version = self.last_built(SCORES_TABLE)
        return {"as_of": as_of, "scores": scores_version and scores_version.path}

    def customers(self) -> DataFrame:
        """Return customer records for joins on id and date. The stored bridge avoids a shuffle in those joins."""
        return self.stored_or(BRIDGE, lambda: self.warehouse.customers)

    def person_link(self) -> PersonLink:
        bridge_version = self.version(BRIDGE)
        if bridge_version:
            return link_by_bridge(self._stored.read_version(bridge_version))
        return link_by_national_id(self.warehouse.customers, self.warehouse.facilities)

    def offers(self, as_of: date) -> DataFrame:
        return self.stored_or(
            SNAPSHOT,
            lambda: build_base_snapshot(self.warehouse.offers, as_of),
            as_of=as_of,
        )

    def aged_offers(self, as_of: date) -> DataFrame:
        def build() -> DataFrame:
            return with_demographics(self.offers(as_of), self.customers(), as_of)

        return self.stored_or(DEMOGRAPHICS, build, as_of=as_of)

    def attributed_offers(self, as_of: date) -> DataFrame:
        def build() -> DataFrame:
            return with_campaign(
                self.aged_offers(as_of), build_daily_segments(self.warehouse.whitelists)
            )

        return self.stored_or(CAMPAIGNS, build, as_of=as_of)

    def panel(self) -> DataFrame:
        def build() -> DataFrame:
            return build_eligible_offers(self.warehouse.offers, self.person_link())

        return self.stored_or(PANEL, build, **PANEL_PARAMS)
