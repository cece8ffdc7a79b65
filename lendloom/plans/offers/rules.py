"""Business rules that define open offers, effective dates, carry-overs and take-ups."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, col, when

from lendloom.functions.dates import (
    as_date,
    month_start,
    calendar_month_diff,
    same_month,
)
from lendloom.functions.measures import is_true
from lendloom.functions.text import parse_amount

NEW = "new"
CARRY_OVER = "carry over"


class TakeupWindow(StrEnum):
    """The window in which a facility must start to count as an offer's take-up. All three definitions are in use."""

    INCLUSIVE = "inclusive"
    PLUS_ONE = "plus_one"
    SAME_MONTH = "same_month"


def is_enabled() -> Column:
    return col("offer_status") == "ENABLED"


def is_unblocked() -> Column:
    return col("offer_status") != "BLOCKED"


def is_open_in_month() -> Column:
    """Check that the offer had neither expired nor been agreed before the start of the snapshot month."""
    snapshot_month = month_start("business_date")
    agreed_date = as_date("agreement_agreed_at")
    return (as_date("expires_at") >= snapshot_month) & (
        agreed_date.isNull() | (agreed_date >= snapshot_month)
    )


def is_carried_over(created_col: str) -> Column:
    return is_true(as_date(created_col) < month_start("business_date"))


def key_date(created_col: str, expires_col: str) -> Column:
    """Return the start of the offer's current term: the creation date, or one month before expiry if renewed."""
    in_first_term = calendar_month_diff(created_col, expires_col) == 1
    return when(in_first_term, as_date(created_col)).otherwise(
        add_months(as_date(expires_col), -1)
    )


def offered_limit() -> Column:
    return parse_amount(
        coalesce(
            "installment_initial_facility_limit", "overdraft_initial_facility_limit"
        )
    )


def took_up(window: TakeupWindow) -> Column:
    """Check whether ``start_date`` falls in the take-up window derived from ``created_date`` and ``expires_date``."""
    start_date = col("start_date")
    created_date = col("created_date")
    expires_date = col("expires_date")
    match TakeupWindow(window):
        case TakeupWindow.INCLUSIVE:
            return start_date.between(created_date, expires_date)
        case TakeupWindow.PLUS_ONE:
            return (start_date > created_date) & (start_date <= expires_date)
        case TakeupWindow.SAME_MONTH:
            effective_date = key_date("created_date", "expires_date")
            return (start_date > effective_date) & same_month(
                start_date, effective_date
            )
