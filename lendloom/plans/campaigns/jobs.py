"""Jobs on whitelists and campaign attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE
from lendloom.operators.checks import RowCounter
from lendloom.operators.lineage import materialise
from lendloom.plans.campaigns import attribution, targeting, whitelists
from lendloom.plans.marts import DATE_PARTITION_COLUMNS, CAMPAIGNS, Marts
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse

ATTRIBUTION_COLUMNS = [
    "business_date",
    "loan_offer_id",
    "customer_id",
    *attribution.CAMPAIGN_COLUMNS,
]


def whitelist_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the regular, credit-test and weekly whitelists into one segment per customer and date."""
    return whitelists.build_daily_segments(Warehouse(spark, data_dir).whitelists)


def whitelist_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, customers, underwriting passes and uploads per whitelist feed and month."""
    return whitelists.profile_feeds(Warehouse(spark, data_dir).whitelists)


def whitelist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whitelisted more than once in a month and flag conflicting segments."""
    return whitelists.find_duplicate_listings(Warehouse(spark, data_dir).whitelists)


def underwriting_waterfall(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Count the customers rejected at each underwriting step, and how many of them still have an offer."""
    tables = Marts(spark, data_dir, marts)
    return whitelists.build_underwriting_waterfall(
        tables.warehouse.whitelists, tables.offers(as_of)
    )


def offer_campaign_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Attribute month-end offers to campaigns using nearby months. Publish only if the row count is unchanged."""
    tables = Marts(spark, data_dir, output=output)
    input_counter = RowCounter(tables.aged_offers(as_of))
    segments = whitelists.build_daily_segments(tables.warehouse.whitelists)
    output_counter = RowCounter(
        attribution.with_campaign(materialise(input_counter.rows), segments)
    )
    published = tables.publish(
        CAMPAIGNS,
        output_counter.rows,
        {"as_of": as_of},
        partition_by=DATE_PARTITION_COLUMNS,
        check=lambda _: output_counter.require(
            input_counter.value, "Campaign attribution"
        ),
    )
    return published.select(ATTRIBUTION_COLUMNS)


def offer_exact_month_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Attribute month-end offers to campaigns using only whitelists from the same month."""
    tables = Marts(spark, data_dir, marts)
    segments = whitelists.build_daily_segments(tables.warehouse.whitelists)
    return attribution.with_campaign(
        tables.aged_offers(as_of), segments, offsets=[0]
    ).select(ATTRIBUTION_COLUMNS)


def campaign_mix_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Report the campaign mix and matches by lookback offset per date, flagging a high share of unknown offers."""
    return attribution.summarize_campaign_mix(
        Marts(spark, data_dir, marts).attributed_offers(as_of)
    )


def campaign_category_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Count customers per campaign category to detect credit tests delivered without a category."""
    return attribution.summarize_category_mix(
        Marts(spark, data_dir, marts).attributed_offers(as_of)
    )


def campaign_target_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    lowest_bin: int = targeting.MIN_SCORE_BIN,
    min_balance: int = targeting.MIN_BALANCE,
) -> DataFrame:
    """Publish the ranked monthly outreach list, with an exclusion reason for each offered customer not targeted.

    Scores are read from the validated ``propensity_score_consolidation`` table if it exists in ``output``.
    """
    tables = Marts(spark, data_dir, output)
    targets = targeting.build_target_list(
        tables.offers(as_of),
        tables.scores(),
        tables.customers(),
        lowest_bin,
        min_balance,
    )
    return TableStore(spark, output).publish("campaign_target_list", targets)
