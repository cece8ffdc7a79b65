"""Per-loan features from the calls and push reminders up to a month after the first due date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from lendloom.functions.dates import as_date
from lendloom.functions.measures import is_true, total
from lendloom.operators.joins import lookup_join
from lendloom.plans.contacts.logs import (
    filter_dated_calls,
    is_overdue_notice,
    extract_linked_loan_id,
    filter_linked_pushes,
    filter_loan_pushes,
)
from lendloom.plans.contacts.statuses import STATUS_CLASSES, classify_status

LOAN_KEY = "deal_reference"

# Call segments by dialer, person contacted and phone type. A call can belong to several segments.
SEGMENTS = ("pred", "manual", "rpc", "tpc", "main", "emerg", "office")
SEGMENT_TOTALS = [f"{segment}_total_calls" for segment in SEGMENTS]

TIMING_DATE_COLUMNS = [
    "first_call_before_due",
    "last_call_before_due",
    "first_call_after_due",
    "last_call_after_due",
]
TIMING_OFFSET_COLUMNS = [
    "diff_first_call_and_before_due",
    "diff_last_call_and_before_due",
    "diff_first_call_and_after_due",
    "diff_last_call_and_after_due",
]


def _segment_conditions() -> dict[str, Column]:
    is_predictive = is_true(col("remark").startswith("Predictive"))
    person_contacted = col("person_contacted")
    phone_type = col("phone_type")
    return {
        "pred": is_predictive,
        "manual": ~is_predictive,
        "rpc": person_contacted == "RPC",
        "tpc": person_contacted == "TPC",
        "main": phone_type == "Main Phone",
        "emerg": phone_type == "Emergency Contact",
        "office": phone_type == "Office",
    }


def _is_in_first_month(date_col: str) -> Column:
    return col(date_col) <= add_months("due_date", 1)


def call_days(calls: DataFrame, *group_cols: str, **conditions: Column) -> DataFrame:
    """Count calls, in total and for each of ``conditions``, by loan, valid ``call_day`` and ``group_cols``.

    Aggregating before any join limits skew: even a heavily dialled loan has only a few rows per day.
    """
    call_counts = calls.groupBy("card_no", "call_date", *group_cols).agg(
        count("*").alias("calls"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return filter_dated_calls(call_counts).withColumnRenamed("card_no", LOAN_KEY)


def with_due_date(call_counts: DataFrame, population: DataFrame) -> DataFrame:
    """Add ``due_date``, dropping calls whose loan is outside the population or has no due date."""
    return lookup_join(
        call_counts,
        population.select(LOAN_KEY, "due_date").dropna(),
        [LOAN_KEY],
        "inner",
    )


def aggregate_first_month_calls(
    population: DataFrame, calls: DataFrame, *, detailed: bool = False
) -> DataFrame:
    """Count each segment's calls by study loan and day. If ``detailed``, also group by collector and outcome."""
    group_cols = ["collector", "outcome"] if detailed else []
    daily_calls = call_days(
        calls.withColumn("outcome", classify_status()),
        *group_cols,
        **_segment_conditions(),
    )
    return with_due_date(daily_calls, population).filter(_is_in_first_month("call_day"))


def with_call_features(population: DataFrame, daily_calls: DataFrame) -> DataFrame:
    """Add ``SEGMENT_TOTALS`` and the first and last call dates before and on or after the due date.

    ``daily_calls`` is the output of ``aggregate_first_month_calls``.
    """
    call_day = col("call_day")
    due_date = col("due_date")
    before_due = when(call_day < due_date, call_day)
    after_due = when(call_day >= due_date, call_day)
    timing_aggs = [
        F.min(before_due),
        F.max(before_due),
        F.min(after_due),
        F.max(after_due),
    ]
    features = daily_calls.groupBy(LOAN_KEY).agg(
        *[
            F.sum(segment).alias(name)
            for segment, name in zip(SEGMENTS, SEGMENT_TOTALS)
        ],
        *[
            agg_expr.alias(name)
            for agg_expr, name in zip(timing_aggs, TIMING_DATE_COLUMNS)
        ],
    )
    offsets = {
        offset: datediff(name, due_date)
        for offset, name in zip(TIMING_OFFSET_COLUMNS, TIMING_DATE_COLUMNS)
    }
    return (
        population.join(features, LOAN_KEY, "left")
        .fillna(0, SEGMENT_TOTALS)
        .withColumns(offsets)
    )


def build_segment_counters(
    population: DataFrame, detailed_calls: DataFrame
) -> DataFrame:
    """Return one row per loan and segment, with call counts by outcome class and the distinct collector count."""
    segment_counts = (
        detailed_calls.unpivot(
            [LOAN_KEY, "collector", "outcome"], list(SEGMENTS), "segment", "calls"
        )
        .filter(col("calls") > 0)
        .groupBy(LOAN_KEY, "segment")
        .agg(
            F.sum("calls").alias("total_calls"),
            *[
                total("calls", col("outcome") == name).alias(name)
                for name in STATUS_CLASSES
            ],
            count_distinct("collector").alias("collectors"),
        )
    )
    return (
        population.select(LOAN_KEY, explode(lit(list(SEGMENTS))).alias("segment"))
        .join(segment_counts, [LOAN_KEY, "segment"], "left")
        .fillna(0, ["total_calls", *STATUS_CLASSES])
    )


def pivot_segment_counters(counters: DataFrame) -> DataFrame:
    """Pivot the segment counters to one row per loan, with columns such as ``rpc_commitment_payment``."""
    by_segment = counters.groupBy(LOAN_KEY).pivot("segment", list(SEGMENTS))
    return by_segment.agg(
        *[F.max(name).alias(name) for name in (*STATUS_CLASSES, "collectors")]
    )


def join_pushes_to_loans(population: DataFrame, notifications: DataFrame) -> DataFrame:
    """Join pushes to study loans on loan and customer ID, keeping those sent up to a month after the due date."""
    pushes = filter_linked_pushes(notifications, LOAN_KEY).withColumn(
        "sent_on", as_date("created_at")
    )
    loans = population.select(LOAN_KEY, "customer_id", "due_date", "cohort_month")
    return lookup_join(pushes, loans, [LOAN_KEY, "customer_id"], "inner").filter(
        _is_in_first_month("sent_on")
    )


def build_notification_counters(
    population: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Count the reminders and overdue notices sent and read for each loan."""
    status = col("notification_status")
    is_read = status == "READ"
    is_overdue = is_overdue_notice()
    conditions = {
        "total_notif_sent": lit(True),
        "total_notif_read": is_read,
        "total_notif_unread": status == "UNREAD",
        "reminder_sent": ~is_overdue,
        "reminder_read": ~is_overdue & is_read,
        "dpd_sent": is_overdue,
        "dpd_read": is_overdue & is_read,
    }
    push_counts = (
        join_pushes_to_loans(population, notifications)
        .groupBy(LOAN_KEY)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return population.select(LOAN_KEY).join(push_counts, LOAN_KEY, "left").fillna(0)


def summarize_notification_timing(
    population: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Summarize when pushes were sent, in days from the due date, by cohort and notification code."""
    days_from_due = datediff("sent_on", "due_date")
    return (
        join_pushes_to_loans(population, notifications)
        .groupBy("cohort_month", "notification_code")
        .agg(
            count("*").alias("sent"),
            count_if(days_from_due < 0).alias("sent_before_due"),
            count_if(days_from_due >= 0).alias("sent_after_due"),
            F.min(days_from_due).alias("earliest_days_from_due"),
            F.max(days_from_due).alias("latest_days_from_due"),
            avg(days_from_due).alias("avg_days_from_due"),
        )
    )


def build_notification_funnel(
    population: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Count pushes per notification code at each funnel stage, from sent to attributed to a study loan."""
    loans = population.select(
        LOAN_KEY, "due_date", "cohort_month", col("customer_id").alias("borrower")
    )
    pushes = (
        filter_loan_pushes(notifications)
        .withColumn(LOAN_KEY, extract_linked_loan_id())
        .withColumn("sent_on", as_date("created_at"))
    )
    sent_to_borrower = col("customer_id") == col("borrower")
    return (
        lookup_join(pushes, loans, [LOAN_KEY])
        .groupBy("notification_code")
        .agg(
            count("*").alias("sent"),
            count(LOAN_KEY).alias("with_loan_id"),
            count("cohort_month").alias("on_studied_loan"),
            count_if(sent_to_borrower).alias("to_its_borrower"),
            count_if(sent_to_borrower & _is_in_first_month("sent_on")).alias("counted"),
        )
    )
