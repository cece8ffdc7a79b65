import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, min_by

from lendloom.functions import dates, labels, measures, ordering, text
from tests.tables import make_df


def applied(spark, data_type, inputs, expression) -> list:
    """Evaluate the expression with the inputs as column ``x`` and return the results in input order."""
    rows = (
        make_df(spark, f"at int, x {data_type}", enumerate(inputs))
        .select("at", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def test_month_and_year_diffs_count_calendar_boundaries(spark):
    days = ["2024-12-31", "2024-12-01", "2025-01-31", "2025-02-01", None]
    new_year = lit(date(2025, 1, 1))
    assert applied(spark, "date", days, dates.calendar_month_diff("x", new_year)) == [
        1,
        1,
        0,
        -1,
        None,
    ]
    assert applied(spark, "date", days, dates.calendar_year_diff("x", new_year)) == [
        1,
        1,
        0,
        0,
        None,
    ]


def test_report_dates_are_the_as_of_date_and_earlier_month_ends(spark):
    days = ["2024-02-28", "2024-02-29", "2025-11-10", "2025-11-09", "2025-11-30"]
    actual = applied(spark, "date", days, dates.is_report_date("x", date(2025, 11, 10)))
    assert actual == [False, True, True, False, False]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Jakarta"])
def test_parse_time_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    time_in_dst_gap = text.parse_time("x", lit(date(2025, 3, 9)))
    assert applied(spark, "string", ["02:30:00"], time_in_dst_gap) == [
        datetime(2025, 3, 9, 2, 30)
    ]
    assert applied(
        spark, "string", ["02:30:00"], dates.format_time_of_day(time_in_dst_gap)
    ) == ["02:30:00"]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    # Synthetic malformed dates.
    invalid_dates = [
        "2025-02-29",
        "2025-2-01",
        " 2025-02-01",
        "2025-02-01\n",
        "2025-02-01T10",
        "0000-01-01",
        None,
    ]
    actual = applied(
        spark, "string", ["2024-02-29", *invalid_dates], text.parse_date("x")
    )
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_parse_time_accepts_timestamp_and_time_only_formats(spark):
    # Synthetic malformed times.
    invalid_times = [
        "24:00:00",
        "10:00:60",
        "9:05",
        "2025-01-02 03:04:05+07",
        "2025-02-30 03:04:05+00",
    ]
    times = ["2025-01-02 03:04:05+00", "23:59:59", *invalid_times]
    actual = applied(
        spark, "string", times, text.parse_time("x", lit(date(2025, 6, 1)))
    )
    assert (
        actual
        == [datetime(2025, 1, 2, 3, 4, 5), datetime(2025, 6, 1, 23, 59, 59)]
        + [None] * 5
    )


def test_parse_amount_accepts_only_unsigned_decimals(spark):
    actual = applied(
        spark,
        "string",
        ["007", "1.5", "7.500.000", "1e6", "-1", "1.", "9" * 16],
        text.parse_amount("x"),
    )
    assert actual == [Decimal(7), Decimal("1.5"), None, None, None, None, None]


def test_text_helpers(spark):
    remarks = ["(Main) said (no)", "() x", "(open", "x (y)"]
    assert applied(spark, "string", remarks, text.extract_leading_tag("x")) == [
        "Main",
        "",
        None,
        None,
    ]
    assert applied(
        spark, "string", ["id=&id=007x", "id=x"], text.extract("x", "id=([0-9]+)")
    ) == ["007", None]
    assert applied(spark, "string", [" ñu  é ", "  "], text.normalise_name("x")) == [
        "ÑU  É",
        None,
    ]
    assert applied(
        spark, "decimal(18,2)", [1250000.5, 2.5], text.format_rupiah("x")
    ) == ["Rp 1,250,001", "Rp 3"]


def test_rounded_ratio_is_exact(spark):
    rng = random.Random(1)
    pairs = [(201, 200), (-201, 200), (1, 8), (1249999999, 10**10), (10**15, 3), (0, 5)]
    pairs += [
        (rng.randint(-(10**6), 10**6), rng.choice([8, -40, 200, 7, 10**9 + 7]))
        for _ in range(500)
    ]

    def round_half_up(quotient: Fraction) -> Decimal:
        cents = int(abs(quotient) * 100 + Fraction(1, 2))
        return Decimal(cents if quotient > 0 else -cents) / 100

    df = make_df(spark, "a bigint, b bigint", [*pairs, (1, 0), (None, 1)])
    for a, b, actual in df.withColumn("q", measures.rounded_ratio("a", "b")).collect():
        assert actual == (
            round_half_up(Fraction(a, b)) if b and a is not None else None
        )


def test_aggregates_over_all_null_input(spark):
    null_df = make_df(spark, "x decimal(18,2), label string", [(None, None)])
    actual = null_df.agg(
        measures.sum_money("x"),
        measures.mean("x"),
        measures.concat_distinct_labels("label", ", "),
    ).first()
    assert tuple(actual) == (0, None, None)


def test_bands_include_their_upper_bound(spark):
    band_expr = labels.band("x", {"low": 2, "mid": 6}, "high", "none")
    assert applied(spark, "int", [-1, 2, 3, 6, 7, None], band_expr) == [
        "low",
        "low",
        "mid",
        "mid",
        "high",
        "none",
    ]


def test_sort_prefix_puts_unlisted_values_last(spark):
    actual = applied(
        spark, "string", ["H", "L", "x", None], labels.add_sort_prefix("x", ["L", "H"])
    )
    assert actual == ["2.H", "1.L", "3.x", "3.Unknown"]


def test_sort_keys_for_aggregates(spark):
    rows = [(None, "a"), ("2025-01-01", "b"), ("2025-02-01", None), ("2025-02-01", "c")]
    df = make_df(spark, "day date, x string", rows)
    latest_then_smallest = ordering.nulls_last_key(
        ordering.descending_time_key("day"), "x"
    )
    assert df.agg(min_by("x", latest_then_smallest)).first()[0] == "c"
