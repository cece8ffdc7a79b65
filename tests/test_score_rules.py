"""Tests for scoring, risk and targeting rules against hand-computed results. All IDs are synthetic."""

from lendloom.plans.campaigns.targeting import build_target_list
from lendloom.plans.models.feeds import compute_monthly_discrimination
from lendloom.plans.scores import attachment, jobs, risk
from tests.tables import append_to_warehouse, make_df, values

SCORES_SCHEMA = (
    "customer_id string, appid string, period date, source string, model_iteration string, split_tagging string,"
    " flag_takeup int, propensity_score double, propensity_score_bin int"
)
OFFERS_SCHEMA = (
    "business_date date, customer_id string, source string, product_code string"
)


def score(customer_id, score_bin, value=0.5, **overrides):
    defaults = {"period": "2025-03-31", "source": "new"}
    return {
        "customer_id": customer_id,
        "propensity_score_bin": score_bin,
        "propensity_score": value,
        **defaults,
        **overrides,
    }


def warning(customer_id, scored_at, value, risk_bin, **overrides):
    score_fields = {"calibrated_score": value, "calibrated_score_bin": risk_bin}
    return {
        "model_name": "ews",
        "customer_id": customer_id,
        "scored_at": scored_at,
        **score_fields,
        **overrides,
    }


def offers(spark, customer_ids):
    return make_df(
        spark,
        OFFERS_SCHEMA,
        [("2025-03-31", customer_id, "new", "DL08") for customer_id in customer_ids],
    )


def test_offer_uses_latest_score_in_month_with_tier_cutoffs_at_bins_two_and_six(spark):
    rows = [
        score(customer_id, score_bin)
        for customer_id, score_bin in zip("abcde", (2, 3, 6, 7, None))
    ]
    rows += [
        score("a", 9, 0.9, period="2025-03-01"),
        score("b", 9, 0.4),
        score("e", 1, 0.1),
    ]
    rows += [score("f", 9, period="2025-04-01"), score("f", 9, source="carry over")]
    scores_df = make_df(spark, SCORES_SCHEMA, rows)
    tiers = values(
        attachment.with_propensity(offers(spark, "abcdef"), scores_df),
        "customer_id",
        "propensity_tier",
    )
    assert [tier.split()[0] for _, tier in tiers] == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "No",
        "No",
    ]
    coverage_df = attachment.compute_score_coverage(offers(spark, "aaef"), scores_df)
    assert values(
        coverage_df, "customers", "customers_with_score", "customers_without_score"
    ) == [(3, 2, 1)]


def test_counts_distinct_customers_per_product_and_bin(spark):
    months = ["2025-03-31", "2025-04-30"]
    offers_df = make_df(
        spark,
        OFFERS_SCHEMA,
        [
            (month, customer_id, "new", None)
            for month in months
            for customer_id in "abc"
        ],
    )
    bins = {"a": (1, 1), "b": (1, 2), "c": (None, None)}
    rows = [
        score(customer_id, score_bin, period=month)
        for customer_id in bins
        for score_bin, month in zip(bins[customer_id], months)
    ]
    shares_df = attachment.count_customers_by_product_bin(
        offers_df, make_df(spark, SCORES_SCHEMA, rows)
    )
    assert values(shares_df) == [(None, 1, 2, 66.67), (None, 2, 1, 33.33)]


def test_risk_match_prefers_latest_prior_month_over_same_month(spark):
    risk_rows = [
        warning("a", "2025-01-31", 1, "older"),
        warning("a", "2025-02-01", 5, "lowest"),
        warning("a", "2025-02-28 23:59", 9, "latest"),
        warning("a", "2025-03-01", 1, "own month"),
        warning("b", "2025-03-31 23:59", 1, "own month"),
        warning("c", "2025-04-01", 1, "later"),
        warning("c", "2025-02-01", 1, "other model", model_name="device"),
    ]
    scores_df = make_df(
        spark, SCORES_SCHEMA, [score(customer_id, 4) for customer_id in "aabc"]
    )
    result_df = risk.crosstab_by_month(
        scores_df, make_df(spark, "risk_scores", risk_rows)
    )
    assert values(result_df, "match_tier", "calibrated_score_bin", "customers") == [
        (1, "lowest", 1),
        (2, "own month", 1),
    ]


def test_application_crosstab_uses_latest_risk_bin_and_counts_unmatched_rows(spark):
    risk_history = [
        ("2025-01-01", "A"),
        ("2025-02-01", None),
        ("2025-02-01", "C"),
        ("2025-02-01", "B"),
    ]
    risk_rows = [
        warning("a", scored_at, 1, risk_bin, appid="7")
        for scored_at, risk_bin in risk_history
    ]
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [score("a", 4, appid=appid) for appid in ("7", "7", "07", None, None)],
    )
    risk_rows.append(warning("a", "2025-01-01", 1, "D"))
    result_df = risk.crosstab_by_application(
        scores_df, make_df(spark, "risk_scores", risk_rows)
    )
    assert values(result_df, "calibrated_score_bin", "score_rows") == [
        (None, 3),
        ("B", 2),
    ]


def test_risk_thresholds_are_exclusive_only_for_bins_eight_and_nine(spark):
    cases = {
        (9, 19, 51): True,
        (9, 20, 51): False,
        (9, 19, 50): False,
        (8, 14, 0): True,
        (8, 15, 0): False,
        (7, 30, 0): True,
        (7, 31, 0): False,
    }
    score_rows, customer_rows = [], []
    for case in cases:
        score_bin, high_pct, low_pct = case
        for index, status in enumerate(
            ["HIGH"] * high_pct
            + ["LOW"] * low_pct
            + [None] * (100 - high_pct - low_pct)
        ):
            customer_id = f"{case}{index}"
            score_rows.append(score(customer_id, score_bin, source=str(case)))
            customer_rows.append(
                {
                    "customer_id": customer_id,
                    "business_date": "2025-02-28",
                    "customer_risk_status": status,
                }
            )
    result_df = risk.compute_risk_concentration(
        make_df(spark, SCORES_SCHEMA, score_rows),
        make_df(spark, "customer_snapshots", customer_rows),
    )
    assert {
        row[:3]: row[3]
        for row in values(
            result_df, "propensity_score_bin", "high_pct", "low_pct", "passes"
        )
    } == cases


def test_target_list_applies_first_matching_exclusion_and_ranks_ties_equally(spark):
    cases = {
        "a": (" high ", 0, 0, 0.9, "high risk", None),
        "b": (None, 99_999.99, 0, 0.9, "low balance", None),
        "c": (None, None, 6, 0.9, "low propensity", None),
        "d": (None, 100_000, 7, 0.9, "unknown", None),
        "e": ("LOW", 100_000, 9, float("nan"), "unknown", None),
        "f": ("LOW", 100_000, 7, 1.0, "target", 1),
        "g": ("MEDIUM", 100_000, 9, 1.0, "target", 1),
        "h": ("LOW", 100_000, 7, 0.0, "target", 3),
    }
    customer_rows = [
        {
            "customer_id": customer_id,
            "business_date": "2025-02-28",
            "customer_risk_status": case[0],
            "total_balance": case[1],
        }
        for customer_id, case in cases.items()
    ]
    customer_rows.append(
        {
            "customer_id": "f",
            "business_date": "2025-03-31",
            "customer_risk_status": "HIGH",
        }
    )
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [score(customer_id, *case[2:4]) for customer_id, case in cases.items()],
    )
    result_df = build_target_list(
        offers(spark, [*cases, "f"]),
        scores_df,
        make_df(spark, "customer_snapshots", customer_rows),
    )
    assert values(result_df, "customer_id", "decision", "priority") == [
        (customer_id, *case[4:]) for customer_id, case in cases.items()
    ]


def test_invalid_keys_are_reported_for_any_feed_and_split(spark, raw):
    rows = [
        {"feed": "retired_dev"},
        {"feed": "new_dev", "split_tagging": "oot", "primary_key": "a|1|2025-02-30"},
    ]
    assert values(
        jobs.score_key_rejects(spark, append_to_warehouse(raw, propensity_feeds=rows))
    ) == [
        ("new_dev", "unreadable period", 1),
        ("retired_dev", "no key", 1),
    ]


def test_auc_change_is_null_after_missing_month(spark):
    positive_score_by_month = {"2025-01-31": 0.9, "2025-02-28": 0.5, "2025-04-30": 0.1}
    rows = [
        score("a", 1, value if label else 0.5, period=month, flag_takeup=label)
        for month, value in positive_score_by_month.items()
        for label in (0, 1)
    ]
    actual = values(
        compute_monthly_discrimination(make_df(spark, SCORES_SCHEMA, rows)),
        "score_month",
        "auc",
        "auc_change",
    )
    assert actual == [
        ("2025-01", 1, None),
        ("2025-02", 0.5, -0.5),
        ("2025-04", 0, None),
    ]
