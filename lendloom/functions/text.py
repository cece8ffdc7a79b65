"""Strict parsers for string columns. Malformed input returns null instead of failing the job."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    nullif,
    regexp_extract,
    substr,
    substring_index,
    trim,
    upper,
    when,
)

from lendloom.functions import ColumnLike, as_column

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
AMOUNT_PATTERN = r"[0-9]{1,15}(?:\.[0-9]{1,2})?"
MOBILE_NUMBER_PATTERN = r"08[0-9]{9,11}"


def fully_matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(substring) for substring in substrings])


def extract(text: ColumnLike, pattern: str) -> Column:
    """Extract the first capture group of the first match. Return null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def parse_date(text: ColumnLike) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(fully_matches(text, DATE_PATTERN), as_column(text).try_cast("date"))


def parse_time(text: ColumnLike, day: ColumnLike) -> Column:
    """Parse a timestamp from 'yyyy-MM-dd HH:mm:ss+00', or from 'HH:mm:ss' combined with ``day``."""
    text = as_column(text)
    is_full_timestamp = fully_matches(text, rf"{DATE_PATTERN} {TIME_PATTERN}\+00")
    with_date = concat(as_column(day).cast("string"), lit(" "), text)
    normalised = when(is_full_timestamp, text.substr(1, 19)).when(
        fully_matches(text, TIME_PATTERN), with_date
    )
    return normalised.try_cast("timestamp_ntz")


def parse_amount(text: ColumnLike) -> Column:
    """Parse plain digits with up to two decimal places. Values such as '7.500.000' and 'N/A' return null."""
    return when(
        fully_matches(text, AMOUNT_PATTERN), as_column(text).try_cast("decimal(18,2)")
    )


def is_mobile_number(text: ColumnLike) -> Column:
    return fully_matches(text, MOBILE_NUMBER_PATTERN)


def extract_leading_tag(text: ColumnLike) -> Column:
    """Extract the text inside the parentheses at the start of a remark."""
    text = as_column(text)
    tag = substr(substring_index(text, ")", 1), lit(2))
    return when(text.startswith("(") & text.contains(")"), tag)


def normalise_name(name: ColumnLike) -> Column:
    """Trim and upper-case a name. Empty names become null so that they never match."""
    return nullif(upper(trim(name)), lit(""))


def format_rupiah(amount: ColumnLike) -> Column:
    """Format an amount for display, e.g. 'Rp 1,250,000'."""
    return concat(lit("Rp "), format_number(F.round(amount, 0), 0))
