"""Persisted stages of a dashboard refresh and row count reconciliation between them."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lendloom.operators.reshape import union_all
from lendloom.plans.campaigns.attribution import with_campaign
from lendloom.plans.campaigns.whitelists import build_daily_segments
from lendloom.plans.marts import (
    DATE_PARTITION_COLUMNS,
    CAMPAIGNS,
    DEMOGRAPHICS,
    SNAPSHOT,
    Marts,
)
from lendloom.plans.offers.snapshot import build_base_snapshot, with_demographics
from lendloom.plans.runs import Run

TABLES = (SNAPSHOT, DEMOGRAPHICS, CAMPAIGNS)


class OfferStages(NamedTuple):
    snapshot: DataFrame
    demographics: DataFrame
    campaign: DataFrame


def store_offer_stages(run: Run, marts: Marts, as_of: date) -> OfferStages:
    """Write the three offer stages partitioned by date, building each from the previous stage's stored output."""
    warehouse = marts.warehouse
    snapshot_df = run.stage(
        SNAPSHOT,
        lambda: build_base_snapshot(warehouse.offers, as_of),
        partition_by=DATE_PARTITION_COLUMNS,
    )
    demographics_df = run.stage(
        DEMOGRAPHICS,
        lambda: with_demographics(snapshot_df, marts.customers(), as_of),
        partition_by=DATE_PARTITION_COLUMNS,
    )
    campaign_df = run.stage(
        CAMPAIGNS,
        lambda: with_campaign(
            demographics_df, build_daily_segments(warehouse.whitelists)
        ),
        keeps_rows="Campaign attribution",
        partition_by=DATE_PARTITION_COLUMNS,
    )
    return OfferStages(snapshot_df, demographics_df, campaign_df)


def reconcile_stages(stages: OfferStages) -> DataFrame:
    """Compare row and customer counts across stages for each date to detect dropped or duplicated rows."""
    tagged_df = union_all(
        df.select("business_date", "customer_id", lit(stage).alias("stage"))
        for stage, df in stages._asdict().items()
    )
    snapshot_rows, demographics_rows, campaign_rows = (
        col(f"{stage}_rows") for stage in stages._fields
    )
    return (
        tagged_df.groupBy("business_date", "customer_id")
        .agg(
            *[
                count_if(col("stage") == stage).alias(f"{stage}_rows")
                for stage in stages._fields
            ]
        )
        .groupBy("business_date")
        .agg(
            *[
                F.sum(f"{stage}_rows").alias(f"{stage}_rows")
                for stage in stages._fields
            ],
            count_if(snapshot_rows > 0).alias("snapshot_customers"),
            count_if(campaign_rows > 0).alias("campaign_customers"),
            F.sum(snapshot_rows - demographics_rows).alias("lost_rows"),
            count_if(campaign_rows > 1).alias("multi_row_customers"),
        )
        .withColumn(
            "conserved",
            (snapshot_rows == demographics_rows) & (demographics_rows == campaign_rows),
        )
    )
