"""Data quality checks for the call and push feeds: days without data, format changes and anomalous loans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, length, lit, when

from lendloom.functions.dates import as_date
from lendloom.functions.measures import any_row_matches, is_true, percent
from lendloom.functions.text import is_mobile_number
from lendloom.operators.reshape import fill_missing_dates, explode_records
from lendloom.plans.contacts.logs import LINKED_LOAN_PATTERN, filter_loan_pushes

# Lengths of the vendor's two time formats.
LONG_TIME = len("yyyy-MM-dd HH:mm:ss+00")
SHORT_TIME = len("HH:mm:ss")

EXCESSIVE_CALLS_THRESHOLD = 1_000


def build_feed_health_report(calls: DataFrame, notifications: DataFrame) -> DataFrame:
    """Report daily volumes, time formats, loan ID extraction rate and freshness, including days without data."""
    time_length = length("call_time")
    daily_calls = calls.groupBy(col("business_date").alias("report_date")).agg(
        F.count("*").alias("calls"),
        count_if(time_length == LONG_TIME).alias("long_times"),
        count_if(time_length == SHORT_TIME).alias("short_times"),
        count_if(~is_true(time_length.isin(LONG_TIME, SHORT_TIME))).alias(
            "other_times"
        ),
    )
    has_loan_id = col("deep_link").rlike(LINKED_LOAN_PATTERN)
    daily_pushes = (
        filter_loan_pushes(notifications)
        .groupBy(as_date("created_at").alias("report_date"))
        .agg(
            F.count("*").alias("pushes"),
            count_if(has_loan_id).alias("pushes_with_loan"),
        )
    )

    def days_since_last_activity(count_col: str):
        # The unpartitioned window is safe because there is only one row per day.
        active_date = when(col(count_col) > 0, col("report_date"))
        return datediff(
            "report_date", F.max(active_date).over(Window.orderBy("report_date"))
        )

    daily_counts = fill_missing_dates(
        daily_calls.join(daily_pushes, "report_date", "full"), "report_date"
    ).fillna(0)
    return daily_counts.withColumns(
        {
            "extraction_pct": percent("pushes_with_loan", "pushes"),
            "zero_activity": (col("calls") == 0) | (col("pushes") == 0),
            "days_since_call": days_since_last_activity("calls"),
            "days_since_push": days_since_last_activity("pushes"),
        }
    )


def find_anomalies(loans: DataFrame, calls: DataFrame) -> DataFrame:
    """Find loans that are overdue but never called, unknown, called excessively, or dialled at malformed numbers."""
    known_loans = loans.groupBy(col("deal_reference").alias("loan_reference")).agg(
        any_row_matches((col("mob") == 1) & (col("acct_3dpd_max") == 1)).alias(
            "went_late"
        )
    )
    called_loans = (
        calls.filter(col("card_no").isNotNull())
        .groupBy(col("card_no").alias("loan_reference"))
        .agg(
            F.count("*").alias("dialled"),
            count_if(~is_mobile_number("dialed_number")).alias("misdialled"),
        )
    )
    call_count = col("dialled")
    invalid_number_count = col("misdialled")
    was_overdue = col("went_late")
    findings = {
        "never_called": when(was_overdue & call_count.isNull(), lit(0).cast("bigint")),
        "unknown_loan": when(was_overdue.isNull(), call_count),
        "excessive_calls": when(call_count > EXCESSIVE_CALLS_THRESHOLD, call_count),
        "bad_number": when(invalid_number_count > 0, invalid_number_count),
    }
    return (
        known_loans.join(called_loans, "loan_reference", "full")
        .select(
            "loan_reference",
            explode_records(
                {"finding": name, "calls": count} for name, count in findings.items()
            ),
        )
        .filter(col("calls").isNotNull())
        .select("finding", "loan_reference", "calls")
    )
