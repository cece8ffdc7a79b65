"""Incremental publication of the offer tables, recomputing only the date partitions affected by new data.

Each published partition tracks the inputs it is computed from:

- ``offer_snapshot``: the offers for that date.
- ``offer_demographics``: the offers and customers for that date, and the reference year for ages.
- ``unified_scores``: the score feeds for that period.
- ``enriched_offers``: the demographics, the scores for that month, and the whitelists in its lookback window.

A partition is rewritten only when one of its inputs has changed.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from lendloom.functions.dates import is_in_dates, month_end, to_month_index
from lendloom.operators.reshape import move_column_first
from lendloom.plans.campaigns.attribution import LOOKBACK_OFFSETS, with_campaign
from lendloom.plans.campaigns.whitelists import build_daily_segments
from lendloom.plans.marts import DEMOGRAPHICS, SNAPSHOT
from lendloom.plans.offers.snapshot import build_base_snapshot, with_demographics
from lendloom.plans.refresh import refresh_changed_dates
from lendloom.plans.scores.attachment import with_propensity
from lendloom.plans.scores.consolidation import unified_scores
from lendloom.sources.inventory import Extract, FileInventory
from lendloom.sources.namespace import Namespace
from lendloom.sources.warehouse import Warehouse

SCORES = "unified_scores"
ENRICHED = "enriched_offers"
INVENTORY = "offer_input_files"
TABLES = (SNAPSHOT, DEMOGRAPHICS, SCORES, ENRICHED)
DAY, PERIOD = "business_date", "period"

OFFERS = "offer_snapshots"
CUSTOMERS = "customer_snapshots"
WHITELISTS = "whitelist_history"
FEEDS = "propensity_feeds"
INPUTS: dict[str, Extract] = {
    OFFERS: lambda df: df,
    CUSTOMERS: lambda df: df.select(DAY, "customer_id", "date_of_birth"),
    WHITELISTS: lambda df: df,
    FEEDS: lambda df: move_column_first(unified_scores(df), PERIOD),
}

ENRICHED_COLUMNS = [
    DAY,
    "loan_offer_id",
    "customer_id",
    "product_code",
    "risk_bracket",
    "limit_offer",
    "key_date",
    "source",
    "age_tier",
    "campaign_segment",
    "campaign_category",
    "risk_group",
    "ews_calibrated_scores_bin",
    "propensity_score",
    "propensity_score_bin",
    "model_iteration",
]


def publish_offers(
    source: Warehouse, target: Namespace, as_of: date, rebuild: bool = False
) -> DataFrame:
    """Refresh the four ``TABLES`` in the target namespace and return the enriched offers, read from the catalog."""
    inventory = FileInventory(target.store, INVENTORY, source, INPUTS, rebuild)
    offer_digests, customer_digests, whitelist_digests, score_digests = map(
        inventory.digests, INPUTS
    )

    def read_raw(table: str, days: Collection[date]) -> DataFrame:
        return inventory.raw_rows(table, days).filter(is_in_dates(DAY, days))

    def publish(
        table: str,
        partition_col: str,
        sources: Mapping[date, object],
        build: Callable[[Sequence[date]], DataFrame],
    ) -> DataFrame:
        def build_rebalanced(days: Sequence[date]) -> DataFrame:
            # Rebalance so that small partitions get one file and large ones get several evenly sized files.
            return build(days).hint("rebalance", partition_col)

        refresh_changed_dates(
            target.store, table, partition_col, sources, build_rebalanced, rebuild
        )
        return target.expose(table)

    snapshot_sources = {
        day: digest
        for day, digest in offer_digests.items()
        if day <= as_of and day in (as_of, month_end(day))
    }
    snapshot = publish(
        SNAPSHOT,
        DAY,
        snapshot_sources,
        lambda days: build_base_snapshot(read_raw(OFFERS, days), as_of),
    )

    def build_demographics(days: Sequence[date]) -> DataFrame:
        return with_demographics(
            snapshot.filter(is_in_dates(DAY, days)), read_raw(CUSTOMERS, days), as_of
        )

    demographics_sources = {
        day: (digest, customer_digests.get(day), as_of.year)
        for day, digest in snapshot_sources.items()
    }
    demographics = publish(DEMOGRAPHICS, DAY, demographics_sources, build_demographics)

    def build_scores(days: Sequence[date]) -> DataFrame:
        return unified_scores(inventory.raw_rows(FEEDS, days)).filter(
            is_in_dates(PERIOD, days)
        )

    scores = publish(SCORES, PERIOD, score_digests, build_scores)

    def build_enriched(days: Sequence[date]) -> DataFrame:
        segments = build_daily_segments(
            read_raw(
                WHITELISTS,
                _get_digests_at_offsets(whitelist_digests, days, LOOKBACK_OFFSETS),
            )
        )
        attributed_offers = with_campaign(
            demographics.filter(is_in_dates(DAY, days)), segments
        )
        monthly_scores = scores.filter(
            is_in_dates(PERIOD, _get_digests_at_offsets(score_digests, days, [0]))
        )
        return with_propensity(attributed_offers, monthly_scores).select(
            ENRICHED_COLUMNS
        )

    enriched_sources = {
        day: (
            digests,
            _get_digests_at_offsets(whitelist_digests, [day], LOOKBACK_OFFSETS),
            _get_digests_at_offsets(score_digests, [day], [0]),
        )
        for day, digests in demographics_sources.items()
    }
    return publish(ENRICHED, DAY, enriched_sources, build_enriched).select(
        ENRICHED_COLUMNS
    )


def _get_digests_at_offsets(
    digests: Mapping[date, str], days: Collection[date], offsets: Collection[int]
) -> dict[date, str]:
    """Return the digests, sorted by date, for the months at the given month ``offsets`` from any of ``days``."""
    months = {to_month_index(day) + offset for day in days for offset in offsets}
    return {
        day: digests[day] for day in sorted(digests) if to_month_index(day) in months
    }
