"""Tests for deposit, transaction and onboarding rules against hand-computed results. All IDs are synthetic."""

from datetime import date

import pytest

from lendloom.plans.customers import jobs as customers
from lendloom.plans.deposits import features, jobs, transactions
from tests.tables import append_to_warehouse, make_df, values

DAY = "2025-08-31"


def account(customer_id, balance, **overrides):
    defaults = {
        "source_table": "CORE",
        "customer_source": "LFS",
        "account_category": "SAVINGS",
    }
    return {
        "full_date": DAY,
        "customer_id": customer_id,
        "total_balance": balance,
        **defaults,
        **overrides,
    }


def record(customer_id, start_date, **overrides):
    defaults = {
        "business_date": DAY,
        "customer_source": "LFS",
        "customer_status": "ACTIVE",
    }
    return {
        "customer_id": customer_id,
        "customer_start_date": start_date,
        **defaults,
        **overrides,
    }


def transaction_row(timestamp, amount=1, customer_id="a", **overrides):
    defaults = {"transaction_status": "SUCCEED"}
    return {
        "customer_id": customer_id,
        "transaction_datetime": timestamp,
        "transaction_amount": amount,
        **defaults,
        **overrides,
    }


def test_product_matrix_counts_funded_core_accounts(spark, raw):
    included = [
        account("a", 1_500_000),
        account("a", 500_000),
        account("b", 250_000, customer_source="LP"),
    ]
    excluded = [
        account("c", 0),
        account("c", 9, source_table="TD"),
        account("c", 9, account_category=None),
    ]
    matrix_df = jobs.funding_product_matrix(
        spark, append_to_warehouse(raw, account_balances=included + excluded)
    )
    assert values(matrix_df.drop("full_date")) == [
        ("SAVINGS", None, 2, 1, 2, 0, 0, 0, 0, 0, 0, 3, 2.25)
    ]


def test_null_currency_does_not_count_toward_multi_currency(spark, raw):
    holdings = [
        ("a", 1499.5, "IDR", "y"),
        ("b", 500, "IDR", "X"),
        ("a", 1000, "USD", None),
        ("b", 1000.5, None, None),
    ]
    rows = [
        account(customer_id, amount, currency_code=currency, account_type=account_type)
        for customer_id, amount, currency, account_type in holdings
    ]
    mix_df = jobs.currency_mix(spark, append_to_warehouse(raw, account_balances=rows))
    columns = [
        "multi_currency_customers",
        "pct_of_accounts",
        "account_types",
        "formatted_balance",
    ]
    assert values(mix_df, "currency_code", *columns) == [
        (None, 0, 25, None, "Rp 1,001"),
        ("IDR", 1, 50, "X; y", "Rp 2,000"),
        ("USD", 1, 25, None, "Rp 1,000"),
    ]


def test_top_customers_require_three_accounts_and_high_users_require_five(spark, raw):
    holdings = {"a": (4, 1), "b": (4, 2), "c": (5, 1), "d": (3, 1), "e": (2, 9)}
    append_to_warehouse(
        raw,
        customer_snapshots=[
            record(customer_id, "2025-01-01" if customer_id < "d" else "2025-01-02")
            for customer_id in holdings
        ],
        account_balances=[
            account(customer_id, amount)
            for customer_id, (count, amount) in holdings.items()
            for _ in range(count)
        ],
    )
    assert values(
        jobs.top_multi_product_customers(spark, raw),
        "customer_id",
        "place",
        "product_user_category",
    ) == [
        ("b", 2, "MEDIUM_PRODUCT_USER"),
        ("c", 1, "HIGH_PRODUCT_USER"),
        ("d", 1, "MEDIUM_PRODUCT_USER"),
    ]


def test_ledger_comparison_and_term_deposit_performance(spark, raw):
    terms = {"tenor": 3, "automatic_rollover": "ARO", "is_early_redemption": True}
    core_accounts = [
        account("a", 10),
        account("a", 100, account_category="TERM DEPOSIT"),
        account("b", None),
    ]
    term_deposits = [
        account("a", 90, source_table="TD", deposit=terms),
        account("c", 5, source_table="TD"),
    ]
    append_to_warehouse(raw, account_balances=core_accounts + term_deposits)
    assert values(jobs.deposit_ledger_comparison(spark, raw).drop("full_date")) == [
        ("a", 2, 110, 1, 90, 20, 1, 10, "In both tables"),
        ("b", 1, 0, None, None, 0, 1, 0, "Only in Core table"),
        ("c", None, None, 1, 5, -5, -1, -5, "Only in TD table"),
    ]
    metric_columns = [
        "avg_interest_rate",
        "avg_tenor_months",
        "rollover_rate_pct",
        "early_redemption_rate_pct",
    ]
    assert values(
        jobs.term_deposit_performance(spark, raw), "total_accounts", *metric_columns
    ) == [(2, None, 3, 50, 50)]


def test_business_hours_end_before_6pm_and_significance_requires_over_1000_transactions(
    spark,
):
    times = [
        "2025-08-01 08:59:59",
        "2025-08-02 09:00",
        "2025-08-03 17:59:59",
        "2025-08-04 18:00",
    ]
    rows = [
        transaction_row(time, transaction_category=category)
        for time in times * 250
        for category in ("QR", "POS")
    ]
    rows += [
        transaction_row(times[0], transaction_category="QR"),
        transaction_row(times[0], transaction_status="FAILED"),
    ]
    patterns_df = transactions.summarize_transaction_patterns(
        make_df(spark, "bank_transactions", rows)
    )
    assert values(
        patterns_df,
        "transaction_count",
        "business_hours_count",
        "weekend_count",
        "significant",
    ) == [
        (1000, 500, 500, False),
        (1001, 500, 500, True),
    ]


def test_daily_series_counts_each_app_transaction_once(spark):
    records = [record("a", None), record("a", None, business_date="2025-07-31")]
    customers_df = make_df(
        spark, "customer_snapshots", [*records, record("b", None, customer_source="LP")]
    )
    rows = [
        transaction_row("2025-01-01", 5),
        transaction_row("2025-01-01 23:59", None),
        transaction_row("2025-01-02", 7, "b"),
    ]
    rows.append(transaction_row("2025-01-03", 2, transaction_status="FAILED"))
    series_df = transactions.build_daily_series(
        make_df(spark, "bank_transactions", rows), customers_df
    )
    assert values(series_df) == [
        (date(2025, 1, 1), 2, 1, 5, 5),
        (date(2025, 1, 3), 1, 1, 2, 7),
    ]


@pytest.mark.parametrize("longest_series", [100, 2], ids=["in one task", "in ranges"])
def test_feature_windows_cover_whole_months_and_quartiles_are_exact(
    spark, longest_series
):
    rows = [
        transaction_row("2024-03-31 23:59:59", 1000),
        transaction_row("2024-04-01", 50),
        transaction_row("2024-12-31 23:59:59", None),
        transaction_row("2025-01-01", 10),
        *[transaction_row("2025-01-01 08:00", 20)] * 2,
        transaction_row("2025-03-31 23:59:59", 40),
        transaction_row("2025-04-01", 1000),
        transaction_row("2025-03-15", 1000, transaction_status="PENDING"),
        transaction_row("2024-09-30", None, "b"),
    ]
    features_df = features.transaction_features(
        make_df(spark, "bank_transactions", rows), [date(2025, 3, 31)], longest_series
    )
    assert values(features_df.drop("feature_date", "transaction_category")) == [
        ("a", 1, 1, 1, 1, 0, 40, 40, 40, 40),
        ("a", 3, 4, 2, 3, 0, 90, 22.5, 10, 20),
        ("a", 6, 5, 3, 3, 0, 90, 22.5, 10, 20),
        ("a", 12, 6, 4, 3, 0, 140, 28, 20, 40),
        ("b", 12, 1, 1, 1, 182, 0, None, None, None),
    ]


def test_onboarding_counts_new_customers_from_month_end_snapshot(spark, raw):
    records = [
        record(
            "a",
            "2025-08-01",
            id_number="1",
            partner_name="Shop",
            business_unit="Funding",
        ),
        record("b", "2025-08-31", id_number="1", partner_name="Ads"),
        record("c", "2025-08-05", customer_source="LP", business_unit="Lending"),
        record("d", "2025-08-05", customer_status="CLOSED", partner_name="Shop"),
        record("e", "2025-07-31"),
        record("f", "2025-08-05", business_date="2025-08-30"),
    ]
    accounts = [
        account("a", 10),
        account("a", 20),
        account("d", None),
        account("b", 5, source_table="TD"),
    ]
    append_to_warehouse(raw, customer_snapshots=records, account_balances=accounts)
    assert values(customers.onboarding_report(spark, raw).drop("business_date")) == [
        (
            "LFS",
            2,
            1,
            200 / 3,
            1,
            0,
            "Ads, Shop",
            date(2025, 8, 1),
            date(2025, 8, 31),
            1,
        ),
        ("LP", 1, 0, 100 / 3, 0, 1, None, date(2025, 8, 5), date(2025, 8, 5), 0),
    ]
    channels_df = customers.acquisition_channel_value(spark, raw)
    assert values(channels_df.drop("business_date")) == [
        ("Shop", "LFS", 2, 30, 15, 100)
    ]
