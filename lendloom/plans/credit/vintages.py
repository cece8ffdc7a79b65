"""Monthly history of days-past-due (DPD) threshold crossings, per loan and aggregated per facility."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    first,
    lit,
    nullifzero,
    when,
    zeroifnull,
)

from lendloom.functions.dates import is_report_date, format_year_month, same_month
from lendloom.functions.labels import first_match
from lendloom.functions.measures import any_row_matches, to_flag, to_money
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.plans.credit.facilities import (
    FACILITY_DATE_KEY,
    filter_direct_facilities,
    is_write_off_booking,
)

LOAN_DATE_KEY = ["business_date", "deal_reference"]

# Maps each threshold's label in column names to the DPD that a loan must exceed to cross it.
DPD_THRESHOLDS = {
    "xdpd": 0,
    **{f"{days}dpd": days for days in (3, 7, 10, 15, 30, 60, 90)},
}
FACILITY_BALANCE_COLUMNS = [
    f"balance_{name}_ever" for name in ("xdpd", "3dpd", "10dpd", "30dpd")
]

NEW_BORROWER_DAYS = 30


def with_threshold_crossings(loans: DataFrame, as_of: date) -> DataFrame:
    """Filter loans to report dates and add an ever-crossed flag and first-crossing balance for each threshold."""
    # Each window partition has one row per report date.
    running_window = (
        Window.partitionBy("deal_reference")
        .orderBy("business_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    outstanding = zeroifnull(-col("outstanding_balance"))
    first_crossing_balances = {
        f"_{name}": first(
            when(col("days_past_due") > days, outstanding), ignorenulls=True
        ).over(running_window)
        for name, days in DPD_THRESHOLDS.items()
    }
    return (
        loans.filter(is_report_date("business_date", as_of))
        .withColumns(first_crossing_balances)
        .select(
            *loans.columns,
            *[
                to_flag(col(f"_{name}").isNotNull()).alias(f"acct_{name}_ever")
                for name in DPD_THRESHOLDS
            ],
            *[
                zeroifnull(f"_{name}").alias(f"balance_{name}_ever")
                for name in DPD_THRESHOLDS
            ],
        )
    )


def loan_vintages(loans: DataFrame, facilities: DataFrame, as_of: date) -> DataFrame:
    """Extend ``with_threshold_crossings`` with the borrower and three definitions of the new/repeat flag."""
    borrowers = (
        facilities.filter(is_report_date("business_date", as_of))
        .select(*FACILITY_DATE_KEY, "cif")
        .distinct()
    )
    output_cols = [
        *LOAN_DATE_KEY,
        "facility_reference",
        "cif",
        "deal_type",
        "mob",
        "cohort_month",
        "plafond",
    ]
    output_cols += [
        f"{measure}_{name}_ever"
        for measure in ("acct", "balance")
        for name in DPD_THRESHOLDS
    ]
    df = lookup_join(
        with_threshold_crossings(loans, as_of), borrowers, FACILITY_DATE_KEY
    )
    df = df.withColumn("cohort_month", format_year_month("start_date"))
    df = materialise(df.select(*output_cols, "start_date", "facility_start_date"))

    first_loan_dates = (
        df.dropna(subset=["cif"])
        .groupBy("business_date", "cif")
        .agg(F.min("start_date").alias("first_day"))
    )
    days_since_first_loan = datediff("start_date", "first_day")
    return lookup_join(df, first_loan_dates, ["business_date", "cif"]).select(
        *output_cols,
        _classify_new_or_repeat(days_since_first_loan <= NEW_BORROWER_DAYS).alias(
            "flag_new_repeat_v1"
        ),
        _classify_new_or_repeat(days_since_first_loan == 0).alias("flag_new_repeat_v2"),
        _classify_new_or_repeat(same_month("start_date", "facility_start_date")).alias(
            "flag_new_repeat_v3"
        ),
    )


def build_facility_detail(
    facilities: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Build the detail table, with one row per direct facility and report date.

    Includes product, grade, impairment components, write-offs and ever-overdue balances.
    """
    written_off = col("written_off")
    business_date = col("business_date")
    first_write_off_date = F.min(when(written_off, business_date)).over(
        Window.partitionBy("deal_reference", "facility_reference")
    )
    loan_metrics = (
        with_threshold_crossings(loans, as_of)
        .filter(col("facility_reference").isNotNull())
        .withColumn("written_off", is_write_off_booking(as_of))
        .withColumn("is_first_write_off", business_date == first_write_off_date)
        .groupBy(*FACILITY_DATE_KEY)
        .agg(
            coalesce(
                F.min(when(written_off, col("deal_type"))), F.min("deal_type")
            ).alias("loan_type"),
            count_if("is_first_write_off").alias("first_write_offs"),
            any_row_matches(written_off & col("recovery_amount").isNotNull()).alias(
                "has_recovery"
            ),
            *[F.sum(name).alias(name) for name in FACILITY_BALANCE_COLUMNS],
        )
    )
    facility_cols = [
        "deal_type",
        "collectability",
        "impairment_drawn",
        "impairment_undrawn",
    ]
    panel = (
        filter_direct_facilities(facilities, as_of)
        .select(*FACILITY_DATE_KEY, *facility_cols)
        .distinct()
    )
    # Dates present only in the loans contribute to the lifetime write-off count and are filtered out afterwards.
    return (
        panel.withColumn("in_panel", lit(True))
        .join(loan_metrics, FACILITY_DATE_KEY, "full")
        .withColumn(
            "wo_loans_ever",
            F.sum("first_write_offs").over(Window.partitionBy("facility_reference")),
        )
        .filter("in_panel")
        .select(
            *FACILITY_DATE_KEY,
            coalesce("deal_type", "loan_type").alias("deal_type"),
            col("collectability").alias("collect_final"),
            "impairment_drawn",
            "impairment_undrawn",
            nullifzero("wo_loans_ever").alias("wo_loans_ever"),
            to_flag(col("has_recovery")).alias("is_recovery"),
            *[to_money(name).alias(name) for name in FACILITY_BALANCE_COLUMNS],
        )
    )


def _classify_new_or_repeat(is_new: Column) -> Column:
    return first_match({"NEW": is_new, "REPEAT": ~is_new})
