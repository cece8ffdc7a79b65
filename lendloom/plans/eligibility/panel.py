"""Label offers with take-up by linking each app customer to the person's credit facility."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from lendloom.defaults import REPORTING_START
from lendloom.functions.dates import as_date, is_month_end
from lendloom.functions.measures import to_flag, is_true, percent
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.plans.customers.systems import CUSTOMER_DATE_KEY
from lendloom.plans.eligibility.bridge import PersonLink
from lendloom.plans.offers import rules
from lendloom.plans.offers.rules import TakeupWindow

PANEL_KEY = ["business_date", "customer_id"]


@dataclass(frozen=True)
class BatchRepair:
    """A date correction for a batch of offers that was loaded early.

    The batch is kept only in the ``counts_on`` month-end snapshot, with ``intended_date`` as its creation date.
    """

    loaded_on: tuple[date, ...]
    intended_date: date
    counts_on: date


BATCH_REPAIRS = (
    BatchRepair(
        (date(2025, 3, 26), date(2025, 3, 27)), date(2025, 4, 5), date(2025, 4, 30)
    ),
)


def _repair_batch(offers: DataFrame, repair: BatchRepair) -> DataFrame:
    in_batch = is_true(col("created_date").isin(*repair.loaded_on))
    corrected_date = when(in_batch, repair.intended_date).otherwise(col("created_date"))
    valid_offers = offers.filter(~in_batch | (col("business_date") == repair.counts_on))
    return valid_offers.withColumn("created_date", corrected_date)


def build_eligible_offers(
    offers: DataFrame,
    person_link: PersonLink,
    *,
    since: date = REPORTING_START,
    repairs: Sequence[BatchRepair] = BATCH_REPAIRS,
    window: TakeupWindow = TakeupWindow.INCLUSIVE,
) -> DataFrame:
    """Return each app customer's latest open offer per month-end, labelled with take-up.

    A person with any facility that is not attributed to the offer is treated as an existing borrower. Their
    offers are not informative about take-up, so they are excluded from every month.
    """
    is_panel_date = (col("business_date") >= since) & is_month_end("business_date")
    candidates = offers.filter(
        is_panel_date & rules.is_unblocked() & rules.is_open_in_month()
    ).withColumns(
        {"created_date": as_date("created_at"), "expires_date": as_date("expires_at")}
    )
    for repair in repairs:
        candidates = _repair_batch(candidates, repair)
    latest_offers = candidates.groupBy(*CUSTOMER_DATE_KEY).agg(
        F.max(struct("created_date", "expires_date")).alias("offer")
    )
    is_carry_over = to_flag(rules.is_carried_over("offer.created_date")).alias(
        "is_carry_over_offer"
    )
    linked_offers = (
        person_link(latest_offers, is_panel_date)
        .filter(col("id_number").isNotNull())
        .select(
            *PANEL_KEY,
            "id_number",
            "offer.*",
            is_carry_over,
            "facility_reference",
            "start_date",
        )
    )
    labelled_offers = materialise(
        linked_offers.withColumn("flag_takeup", to_flag(rules.took_up(window)))
    )
    existing_borrowers = labelled_offers.filter(
        col("facility_reference").isNotNull() & (col("flag_takeup") == 0)
    )
    return lookup_join(
        labelled_offers,
        existing_borrowers.select("id_number").distinct(),
        ["id_number"],
        "left_anti",
    )


def trace_agreed_offers(offers: DataFrame, person_link: PersonLink) -> DataFrame:
    """Join each customer's agreed offer per date to the person's latest facility, with a flag per take-up window."""
    agreed_offers = (
        offers.filter(col("agreement_agreed_at") >= col("created_at"))
        .groupBy(*CUSTOMER_DATE_KEY)
        .agg(F.max(struct("expires_at", "created_at")).alias("offer"))
        .withColumns(
            {
                "created_date": as_date("offer.created_at"),
                "expires_date": as_date("offer.expires_at"),
            }
        )
    )
    return person_link(agreed_offers, lit(True)).select(
        *PANEL_KEY,
        "id_number",
        "created_date",
        "expires_date",
        "start_date",
        to_flag(col("facility_reference").isNotNull()).alias("flag_disburse"),
        *[
            to_flag(rules.took_up(window)).alias(f"takeup_{window}")
            for window in TakeupWindow
        ],
    )


def summarize_trace(trace: DataFrame) -> DataFrame:
    """Count traced offers, disbursements and take-ups under each window, per date."""
    return trace.groupBy("business_date").agg(
        count("*").alias("offers"),
        F.sum("flag_disburse").alias("disbursed"),
        *[
            F.sum(f"takeup_{window}").alias(f"takeup_{window}")
            for window in TakeupWindow
        ],
        percent(F.sum("flag_disburse"), count("*")).alias("disbursed_pct"),
    )
