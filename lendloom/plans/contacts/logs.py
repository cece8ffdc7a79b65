"""Parse the vendor's call log, extract loan IDs from push reminders, and map both to a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, lit, when

from lendloom.functions import evaluate_once
from lendloom.functions.dates import as_date
from lendloom.functions.labels import first_match
from lendloom.functions.measures import is_true
from lendloom.functions.text import extract, extract_leading_tag, parse_date, parse_time
from lendloom.plans.contacts.statuses import classify_status

REPAYMENT_REMINDER = "DL_Repayment_Reminder"
OVERDUE_NOTICE = "DL_Overdue_Reminder"

# A reminder's deep link opens the loan and is the only field that contains the loan ID.
LINKED_LOAN_PATTERN = "accountId=([0-9]+)"

CALL = "Collection_Call"
PUSH = "Push_Notification"
MESSENGER = "Messenger"


def filter_loan_pushes(notifications: DataFrame) -> DataFrame:
    """Filter notifications to repayment reminders and overdue notices."""
    return notifications.filter(
        col("notification_code").isin(REPAYMENT_REMINDER, OVERDUE_NOTICE)
    )


def is_overdue_notice() -> Column:
    return col("notification_code") == OVERDUE_NOTICE


def extract_linked_loan_id() -> Column:
    return evaluate_once(extract("deep_link", LINKED_LOAN_PATTERN))


def filter_linked_pushes(notifications: DataFrame, id_col: str) -> DataFrame:
    """Keep loan pushes whose deep link contains a loan ID, and add that ID as ``id_col``."""
    return (
        filter_loan_pushes(notifications)
        .withColumn(id_col, extract_linked_loan_id())
        .filter(col(id_col).isNotNull())
    )


def filter_dated_calls(calls: DataFrame) -> DataFrame:
    """Parse ``call_day`` and keep the calls that have a loan ID and a valid date."""
    return calls.withColumn("call_day", evaluate_once(parse_date("call_date"))).dropna(
        subset=["card_no", "call_day"]
    )


def clean_calls(calls: DataFrame) -> DataFrame:
    """Parse call dates and times. Invalid rows are kept and tagged with their first ``defect``."""
    defect_cols = {
        "no_loan": "card_no",
        "bad_date": "call_day",
        "bad_time": "called_at",
    }
    return (
        calls.withColumn("call_day", parse_date("call_date"))
        .withColumn("called_at", parse_time("call_time", "call_day"))
        .select(
            "business_date",
            "card_no",
            "call_day",
            "called_at",
            datediff("business_date", "call_day").alias("days_late"),
            "status",
            "dpd",
            "collector",
            "campaign_name",
            "person_contacted",
            extract_leading_tag("remark").alias("remark_tag"),
            first_match(
                {name: col(column).isNull() for name, column in defect_cols.items()}
            ).alias("defect"),
        )
    )


def count_calls_by_defect(cleaned_calls: DataFrame) -> DataFrame:
    """Count calls per defect. Valid calls are counted under a null ``defect``."""
    return cleaned_calls.groupBy("defect").agg(count("*").alias("calls"))


def count_calls_by_status(calls: DataFrame) -> DataFrame:
    """Count calls per raw vendor status, so that new spellings show up in the 'other' class."""
    return calls.groupBy("status").agg(
        classify_status().alias("status_category"), count("*").alias("calls")
    )


def build_contact_log(calls: DataFrame, notifications: DataFrame) -> DataFrame:
    """Union the calls and pushes that have a loan ID, with standardized channel and category columns."""
    return extract_call_contacts(calls).unionByName(
        extract_push_contacts(notifications), allowMissingColumns=True
    )


def extract_call_contacts(calls: DataFrame) -> DataFrame:
    campaign = col("campaign_name")
    channel_conditions = {
        "IVR/Robocall": campaign.contains("IVR"),
        MESSENGER: col("status").contains("WA -"),
        "Predictive Dialer Call": campaign.isNotNull(),
    }
    return clean_calls(calls.filter(col("card_no").isNotNull())).select(
        lit(CALL).alias("activity_type"),
        col("card_no").alias("loan_reference"),
        col("call_day").alias("activity_date"),
        col("called_at").alias("activity_time"),
        "status",
        classify_status().alias("category"),
        first_match(channel_conditions, "Manual Call").alias("channel"),
        is_true(col("dpd") > 0).alias("is_dpd"),
        "collector",
        "person_contacted",
    )


def extract_push_contacts(notifications: DataFrame) -> DataFrame:
    return filter_linked_pushes(notifications, "loan_reference").select(
        lit(PUSH).alias("activity_type"),
        "loan_reference",
        as_date("created_at").alias("activity_date"),
        col("created_at").alias("activity_time"),
        col("notification_status").alias("status"),
        when(is_overdue_notice(), "push_dpd")
        .otherwise("push_reminder")
        .alias("category"),
        lit(PUSH).alias("channel"),
        is_overdue_notice().alias("is_dpd"),
    )
