"""Tests for customer and deposit rules against hand-computed results. All IDs and phone numbers are synthetic."""

from datetime import date

from lendloom.plans.customers import jobs as customers
from lendloom.plans.customers.systems import PLACEHOLDER_ID
from tests.tables import append_to_warehouse, values


def record(customer_id, business_date="2025-08-31", **overrides):
    return {
        "customer_id": customer_id,
        "business_date": business_date,
        "customer_source": "LFS",
        "customer_status": "ACTIVE",
        **overrides,
    }


def test_account_and_transaction_joins_do_not_fan_out(spark, raw):
    account = {
        "customer_id": "01",
        "full_date": "2025-08-31",
        "source_table": "CORE",
        "total_balance": 10,
    }
    payment = {
        "customer_id": "01",
        "debit_credit_flag": "DEBIT",
        "transaction_amount": 1,
    }
    append_to_warehouse(
        raw,
        customer_snapshots=[record("01"), record("02")],
        account_balances=[{**account, "account_number": number} for number in "12"],
        bank_transactions=[{**payment, "transaction_id": number} for number in "123"],
    )
    actual = values(
        customers.customer_360(spark, raw),
        "customer_id",
        "total_balance_idr",
        "total_debits",
    )
    assert actual == [("01", 20, 3), ("02", 0, 0)]


def test_linked_groups_are_transitive_and_ignore_placeholders(spark, raw):
    records = [
        record("a", id_number="1"),
        record("b", id_number="1"),
        record("b", "2025-01-31", phone_number="08000000001"),
        record("c", id_number=PLACEHOLDER_ID, phone_number="08000000001"),
        record("d", id_number=PLACEHOLDER_ID, phone_number="-"),
        record("e", id_number="08000000001", phone_number="-"),
    ]
    actual = values(
        customers.linked_customer_groups(
            spark, append_to_warehouse(raw, customer_snapshots=records)
        )
    )
    assert actual == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_nested_and_flat_registries_contain_same_records(spark, raw):
    id_numbers = {"a": "1", "b": PLACEHOLDER_ID, "c": PLACEHOLDER_ID, "d": None}
    append_to_warehouse(
        raw,
        customer_snapshots=[
            record(customer_id, id_number=number, total_balance=5)
            for customer_id, number in id_numbers.items()
        ],
    )
    as_of = date(2025, 8, 31)
    exploded_df = customers.customer_master_registry(
        spark, raw, as_of=as_of
    ).selectExpr("*", "inline(customer_records)")
    flat_df = customers.customer_registry_records(spark, raw, as_of=as_of)
    assert values(exploded_df, *flat_df.columns) == values(flat_df)
    assert values(flat_df, "customer_id", "total_relationship_balance") == [
        ("a", 5),
        ("b", 10),
        ("c", 10),
    ]


def test_profile_columns(spark, raw):
    records = [
        record("a", "2025-01-31", province="Hills"),
        record(
            "a",
            date_of_birth="1996-12-31",
            customer_start_date="2025-01-31",
            province="Province Mekvorvor",
        ),
        record(
            "b",
            date_of_birth="1997-01-01",
            province="province mekvorvor ",
            phone_number="+62 812-0000-0000",
        ),
        record("b", "2025-12-31", province="Hills"),
        record("c", province="Isles", phone_number="08000000000"),
        record("d", phone_number="0812"),
        *[
            record(customer_id, province="Isles", phone_number="08090000000")
            for customer_id in "efg"
        ],
    ]
    append_to_warehouse(raw, customer_snapshots=records)
    profiles_df = customers.customer_profile_columns(spark, raw)
    assert values(
        profiles_df,
        "customer_id",
        "age_generation",
        "months_on_book",
        "is_metro_core",
        "mobile_operator",
    ) == [
        ("a", "Millennial", 10, True, "Unknown"),
        ("b", "Generation Z", None, True, "Telkomsel"),
        ("c", "Unknown", None, False, "Network A"),
        ("d", "Unknown", None, None, "Unknown"),
        *[(customer_id, "Unknown", None, False, "Other") for customer_id in "efg"],
    ]
    profiles_df = customers.customer_profile_columns(
        spark, raw, regions={"island": ["isles"]}, operators={"Own": ["0800"]}
    )
    island_customers = values(
        profiles_df.filter("is_island"), "customer_id", "mobile_operator"
    )
    assert island_customers == [
        ("c", "Own"),
        *[(customer_id, "Other") for customer_id in "efg"],
    ]
