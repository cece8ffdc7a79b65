"""Funnel metrics for the seven stages of the in-app loan journey.

Events for irrelevant customers and dates are filtered out at the scan. The rest are pre-aggregated by customer and
day before the join to offers, so the join stays small even when a monitoring bot produces a large share of them.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, datediff, struct, when

from lendloom.functions.dates import as_date, start_of_day
from lendloom.functions.labels import first_match
from lendloom.functions.measures import any_row_matches, percent, total
from lendloom.functions.text import contains_any
from lendloom.operators.joins import bloom_prefilter
from lendloom.operators.reshape import explode_records
from lendloom.plans.eligibility.panel import PANEL_KEY

LOAN_MARKER = "DL"
OTHER_STAGE = "other"

# Stages in journey order, mapped to the event name substrings that identify them.
STAGES = {
    "entry": ("_DL_entry_",),
    "loan_hub": ("_DL_inquiry_", "_DL_hub_"),
    "landing": ("_DL_draw_landing",),
    "drawdown": ("_DL_draw_drawdown",),
    "confirmation": ("_DL_draw_confirm",),
    "pii": ("_DL_draw_pii",),
    "agreement": ("_DL_draw_agreement",),
}


def extract_loan_events(events: DataFrame) -> DataFrame:
    """Filter to loan screen events from logged-in customers and add a ``stage`` column. Supports streaming input."""
    event_name = F.col("event_name")
    stage = first_match(
        {
            stage: contains_any(event_name, patterns)
            for stage, patterns in STAGES.items()
        },
        OTHER_STAGE,
    )
    return events.filter(
        F.col("customer_id").isNotNull() & event_name.contains(LOAN_MARKER)
    ).withColumn("stage", stage)


def stage_number() -> Column:
    """Return the 1-based position of ``stage`` in the journey."""
    return first_match(
        {number: _is_in_stage(stage) for number, stage in enumerate(STAGES, 1)}
    )


def last_open_day() -> Column:
    """Return the last day a panel offer is open: its take-up date if it has one, otherwise its expiry date."""
    return coalesce("start_date", "expires_date")


def filter_taken_up_offers(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("flag_takeup") == 1)


def prefilter_log_by_offers(
    log_df: DataFrame, time_col: str, offers: DataFrame
) -> DataFrame:
    """Filter a log to the offers' overall date range and, approximately (Bloom filter), to their customers."""
    min_date, max_date = offers.agg(
        F.min("created_date"), F.max(last_open_day())
    ).first()
    if min_date is None or max_date is None:
        return log_df.limit(0)
    log_df = log_df.filter(F.col(time_col) >= start_of_day(min_date))
    if max_date < date.max:
        log_df = log_df.filter(
            F.col(time_col) < start_of_day(max_date + timedelta(days=1))
        )
    return bloom_prefilter(log_df, "customer_id", offers.select("customer_id"))


def _with_stage_visits(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Left join each offer to the event count (``events``) and ``latest`` event time per open day and ``stage``.

    ``offers`` is scanned three times, so it should come from a materialised table.
    """
    daily_visits = (
        prefilter_log_by_offers(
            extract_loan_events(events).filter(~_is_in_stage(OTHER_STAGE)),
            "event_time",
            offers,
        )
        .groupBy(
            F.col("customer_id").alias("visitor"),
            as_date("event_time").alias("day"),
            "stage",
        )
        .agg(count("*").alias("events"), F.max("event_time").alias("latest"))
    )
    is_offer_open = F.col("day").between(F.col("created_date"), last_open_day())
    return offers.join(
        daily_visits, [F.col("customer_id") == F.col("visitor"), is_offer_open], "left"
    )


def _is_in_stage(stage: str) -> Column:
    return F.col("stage") == stage


def compute_stage_shares(events: DataFrame) -> DataFrame:
    """Compute each customer's loan event count and the percentage of those events in each stage."""
    shares = [
        percent(count_if(_is_in_stage(stage)), count("*"))
        for stage in (*STAGES, OTHER_STAGE)
    ]
    return (
        extract_loan_events(events)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_events"),
            *[
                share.alias(f"pct_{stage}")
                for share, stage in zip(shares, (*STAGES, OTHER_STAGE))
            ],
        )
    )


def build_stage_summary(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Summarise each taken-up offer with the event count, latest event time and days to agreement per stage."""
    group_cols = [*PANEL_KEY, "created_date", "start_date"]
    *earlier_stages, agreement_stage = STAGES
    start_cols = {
        "created": "created_date",
        **{stage: f"latest_{stage}" for stage in earlier_stages},
    }
    agreement_date = as_date(f"latest_{agreement_stage}")
    return (
        _with_stage_visits(filter_taken_up_offers(panel), events)
        .groupBy(*group_cols)
        .agg(
            *[
                total("events", _is_in_stage(stage)).alias(f"total_{stage}")
                for stage in STAGES
            ],
            *[
                F.max(when(_is_in_stage(stage), F.col("latest"))).alias(
                    f"latest_{stage}"
                )
                for stage in STAGES
            ],
        )
        .withColumns(
            {
                f"diff_agree_{name}": datediff(agreement_date, as_date(col))
                for name, col in start_cols.items()
            }
        )
    )


def build_dropoff_funnel(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Count the offers that visited, reached or passed, and stopped at each stage, by month and offer type."""
    cohort_cols = ["business_date", "is_carry_over_offer", "flag_takeup"]
    furthest_stage = F.col("furthest")
    stage_counts = {
        stage: struct(
            count_if(f"visited_{stage}").alias("visited"),
            count_if(furthest_stage >= number).alias("reached"),
            count_if(furthest_stage == number).alias("stopped"),
        )
        for number, stage in enumerate(STAGES, 1)
    }
    exploded_stages = explode_records(
        {"stage_number": number, "stage": stage, "counts": F.col(stage)}
        for number, stage in enumerate(STAGES, 1)
    )
    return (
        _with_stage_visits(panel, events)
        .groupBy(*cohort_cols, "customer_id")
        .agg(
            F.max(stage_number()).alias("furthest"),
            *[
                any_row_matches(_is_in_stage(stage)).alias(f"visited_{stage}")
                for stage in STAGES
            ],
        )
        .groupBy(*cohort_cols)
        .agg(
            count("*").alias("offers"),
            *[counts.alias(stage) for stage, counts in stage_counts.items()],
        )
        .select(*cohort_cols, "offers", exploded_stages)
        .select(*cohort_cols, "stage_number", "stage", "offers", "counts.*")
        .withColumn(
            "drop_off_pct",
            when(F.col("stage_number") < len(STAGES), percent("stopped", "reached")),
        )
    )
