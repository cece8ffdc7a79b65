"""Cost-of-credit panel: one row per direct-lending facility and month-end, with aggregated loan metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    last_day,
    lit,
    when,
    zeroifnull,
)

from lendloom.functions.dates import is_report_date, calendar_month_diff, same_month
from lendloom.functions.labels import band, first_match
from lendloom.functions.measures import (
    MONEY_TYPE,
    to_flag,
    is_true,
    to_money,
    sum_money,
    safe_divide,
)
from lendloom.operators.joins import lookup_join
from lendloom.plans.customers.systems import (
    APP,
    LENDING_SYSTEM,
    filter_by_system,
    filter_by_date,
)
from lendloom.plans.eligibility.bridge import DIRECT_FACILITY

FACILITY_DATE_KEY = ["business_date", "facility_reference"]

# Maximum days past due (DPD) per arrears bucket and collectability grade; higher values map to bucket 7 and grade 5.
ARREARS_BUCKETS = {1: 30, 2: 60, 3: 90, 4: 120, 5: 150, 6: 180}
COLLECTABILITY_GRADES = {2: 90, 3: 120, 4: 150}

# Each column sums the balances of loans whose DPD exceeds its threshold.
OVERDUE_BALANCE_THRESHOLDS = {
    "balance_xdpd": 0,
    "balance_3dpd": 3,
    "balance_10dpd": 10,
    "balance_30dpd": 30,
}

WRITE_OFF_COLUMNS = [
    "is_wo",
    "wo_loans",
    "wo_amount",
    "wo_date_ever",
    "wo_amount_ever",
    "recovery_amount_ever",
]
ARREARS_COLUMNS = [
    "total_loans",
    "active_loans",
    "latest_start_date",
    "days_past_due_max",
    "days_past_due_max_ever",
    *OVERDUE_BALANCE_THRESHOLDS,
]


def impairment() -> Column:
    return (zeroifnull("impairment_drawn") + zeroifnull("impairment_undrawn")).cast(
        MONEY_TYPE
    )


def _bucket_days_past_due(dpd_col: str, buckets: dict[int, int]) -> Column:
    """Map DPD to a bucket. Zero or null maps to the first bucket - 1, and DPD above all bounds to the last + 1."""
    return when(zeroifnull(dpd_col) == 0, min(buckets) - 1).otherwise(
        band(dpd_col, buckets, max(buckets) + 1)
    )


def _is_written_off() -> Column:
    return is_true(col("business_date") >= col("wo_date_ever"))


def filter_direct_facilities(facilities: DataFrame, as_of: date) -> DataFrame:
    return facilities.filter(
        (col("facility_type") == DIRECT_FACILITY)
        & is_report_date("business_date", as_of)
    )


def is_write_off_booking(as_of: date) -> Column:
    """Return whether the row is a written-off loan's snapshot on the report date of its closing month."""
    in_closing_month = is_report_date("business_date", as_of) & same_month(
        "closed_date", "business_date"
    )
    return (col("close_reason") == "WO") & in_closing_month


def build_credit_status(facilities: DataFrame, as_of: date) -> DataFrame:
    """Compute age, tenor, utilisation, arrears buckets, grade and impairment per facility and report date."""
    initial_limit = col("initial_plafond")
    current_limit = col("plafond")
    latest_limit = when(initial_limit > current_limit, initial_limit).otherwise(
        current_limit
    )
    outstanding = -col("outstanding")
    return (
        filter_direct_facilities(facilities, as_of)
        .select(
            *FACILITY_DATE_KEY,
            "cif",
            "status",
            calendar_month_diff("start_date", "business_date").alias("mob_facility"),
            calendar_month_diff("start_date", "maturity_date").alias("tenor_facility"),
            date_format("start_date", "yyyyMM").alias("month_booking"),
            latest_limit.alias("latest_plafond"),
            outstanding.alias("os"),
            safe_divide(outstanding, latest_limit).alias("utilisation"),
            _bucket_days_past_due("dpd_principal", ARREARS_BUCKETS).alias(
                "dpd_bucket_max"
            ),
            _bucket_days_past_due("dpd_final", ARREARS_BUCKETS).alias(
                "dpd_bucket_final"
            ),
            _bucket_days_past_due("dpd_principal", COLLECTABILITY_GRADES).alias(
                "collect_max"
            ),
            impairment().alias("impairment"),
        )
        .distinct()
    )


def _aggregate_loans_by_facility_date(loans: DataFrame, as_of: date) -> DataFrame:
    """Aggregate loans by facility and snapshot date. Each write-off is counted once, in the loan's closing month."""
    is_active = col("status") == "ACTIVE"
    dpd = col("days_past_due")
    outstanding = -col("outstanding_balance")
    return (
        loans.filter(
            (col("business_date") <= as_of) & col("facility_reference").isNotNull()
        )
        .withColumn("written_off", is_write_off_booking(as_of))
        .groupBy("facility_reference", "business_date")
        .agg(
            count("*").alias("total_loans"),
            count_if(is_active).alias("active_loans"),
            F.max(when(is_active, col("start_date"))).alias("latest_start_date"),
            F.max(dpd).alias("days_past_due_max"),
            *[
                sum_money(outstanding, dpd > days).alias(name)
                for name, days in OVERDUE_BALANCE_THRESHOLDS.items()
            ],
            count_if("written_off").alias("wo_loans"),
            sum_money(-col("write_off_amount"), col("written_off")).alias("wo_amount"),
            sum_money(-col("recovery_amount"), col("written_off")).alias("recovered"),
        )
    )


def with_loan_history(
    credit_status: DataFrame, loans: DataFrame, as_of: date
) -> DataFrame:
    """Add ``WRITE_OFF_COLUMNS`` and ``ARREARS_COLUMNS`` to each facility row in a single scan of the loans."""
    # Each window partition has one row per snapshot date. The full outer join keeps dates present only
    # in the loans so they contribute to the lifetime aggregates; those rows are filtered out afterwards.
    facility_window = Window.partitionBy("facility_reference")
    has_write_off = col("wo_loans") > 0
    return (
        credit_status.withColumn("in_panel", lit(True))
        .join(
            _aggregate_loans_by_facility_date(loans, as_of),
            ["facility_reference", "business_date"],
            "full",
        )
        .withColumns(
            {
                "is_wo": to_flag(has_write_off),
                "wo_date_ever": F.min(
                    when(has_write_off, last_day("business_date"))
                ).over(facility_window),
                "wo_amount_ever": F.sum("wo_amount").over(facility_window),
                "recovery_amount_ever": F.sum("recovered").over(facility_window),
                "days_past_due_max_ever": F.max("days_past_due_max").over(
                    facility_window
                ),
            }
        )
        .filter("in_panel")
        .withColumns(
            {
                **{
                    name: zeroifnull(name)
                    for name in ("total_loans", "active_loans", "wo_loans")
                },
                **{
                    name: to_money(name)
                    for name in ("wo_amount", *OVERDUE_BALANCE_THRESHOLDS)
                },
                "wo_amount_ever": when(_is_written_off(), col("wo_amount_ever")),
                "recovery_amount_ever": when(
                    _is_written_off(), col("recovery_amount_ever")
                ),
            }
        )
        .select(*credit_status.columns, *WRITE_OFF_COLUMNS, *ARREARS_COLUMNS)
    )


def build_cost_of_credit(
    history: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Add borrower IDs and a final status to the facility history.

    From the write-off date onward, maximum DPD is replaced by its lifetime maximum and the overdue
    balances by the lifetime write-off amount.
    """
    snapshot = filter_by_date(customers, as_of)
    app_ids = (
        filter_by_system(snapshot, APP)
        .groupBy("id_number")
        .agg(F.max("customer_id").alias("customer_id_lfs"))
    )
    borrowers = filter_by_system(snapshot, LENDING_SYSTEM).select(
        col("customer_id").alias("cif"), "id_number"
    )

    status = col("status")
    written_off = _is_written_off()
    final_status = first_match(
        {"ACTIVE": status == "ACTIVE", "WO": (status == "CLOSED") & written_off},
        "INACTIVE",
    )
    overrides = {
        "days_past_due_max": "days_past_due_max_ever",
        **dict.fromkeys(OVERDUE_BALANCE_THRESHOLDS, "wo_amount_ever"),
    }
    non_key_cols = [name for name in history.columns if name not in FACILITY_DATE_KEY]
    return (
        history.join(lookup_join(borrowers, app_ids, ["id_number"]), "cif", "left")
        .select(
            *FACILITY_DATE_KEY,
            "id_number",
            "customer_id_lfs",
            final_status.alias("status_final"),
            *non_key_cols,
        )
        .withColumns(
            {
                name: when(written_off, col(source)).otherwise(col(name))
                for name, source in overrides.items()
            }
        )
    )
