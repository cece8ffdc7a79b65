"""Declared schemas of the raw tables. IDs are strings to preserve leading zeros."""

SCHEMAS = {
    "customer_snapshots": """
        business_date date, customer_id string, id_number string, customer_source string,
        customer_start_date date, full_name string, date_of_birth date, gender string, occupation string,
        province string, partner_name string, business_unit string, customer_risk_status string,
        is_on_pep boolean, is_on_tbl boolean, is_on_bbl boolean, phone_number string,
        customer_status string, total_balance decimal(18,2), balance_tier_description string
    """,
    "offer_snapshots": """
        business_date date, loan_offer_id string, customer_id string, product_code string,
        offer_status string, risk_bracket string, installment_initial_facility_limit string,
        overdraft_initial_facility_limit string, created_at timestamp_ntz, updated_at timestamp_ntz,
        expires_at timestamp_ntz, agreement_agreed_at timestamp_ntz
    """,
    "whitelist_history": """
        business_date date, feed string, customer_id string, waterfall_failure_step string,
        flag_offer_upload string, category string, risk_group string, ews_calibrated_scores_bin string
    """,
    "propensity_feeds": """
        feed string, primary_key string, split_tagging string, flag_takeup int, scores double,
        scores_bin double, balance_min_1m double, app_events_1m double, transfers_3m double,
        bureau_utilisation double, bureau_active_loans double, device_make string
    """,
    "risk_scores": """
        scored_at timestamp_ntz, model_name string, customer_id string, appid string,
        calibrated_score int, calibrated_score_bin string,
        raw_features struct<monthly_income: double, debt_ratio: double, max_dpd_24m: int>
    """,
    "facility_snapshots": """
        business_date date, facility_reference string, cif string, facility_type string, deal_type string,
        status string, start_date date, maturity_date date, initial_plafond decimal(18,2),
        plafond decimal(18,2), outstanding decimal(18,2), dpd_principal int, dpd_final int,
        collectability int, impairment_drawn decimal(18,2), impairment_undrawn decimal(18,2)
    """,
    "loan_snapshots": """
        business_date date, deal_reference string, facility_reference string, lfs_customer_id string,
        id_number string, deal_type string, status string, mob int, start_date date,
        facility_start_date date, first_due_date date, maturity_date date, closed_date date,
        close_reason string, plafond decimal(18,2), plafond_facility decimal(18,2),
        outstanding_balance decimal(18,2), days_past_due int, acct_3dpd_max int,
        write_off_amount decimal(18,2), recovery_amount decimal(18,2)
    """,
    "collection_calls": """
        business_date date, call_date string, call_time string, card_no string, dpd int, status string,
        remark string, collector string, campaign_name string, phone_type string,
        person_contacted string, dialed_number string
    """,
    "notifications": """
        notification_id string, notification_source string, customer_id string, notification_code string,
        notification_status string, deep_link string, created_at timestamp_ntz, sent_at timestamp_ntz,
        delivered_at timestamp_ntz, read_at timestamp_ntz
    """,
    "app_events": """
        event_time timestamp_ntz, customer_id string, event_name string, session_id bigint,
        campaign_name string, campaign_type string,
        device struct<platform: string, make: string, app_version: string>,
        event_props array<struct<key: string, value: struct<
            bool_value: boolean, int_value: bigint, float_value: double, string_value: string>>>,
        inserted_at timestamp_ntz
    """,
    "account_balances": """
        full_date date, source_table string, account_number string, customer_id string,
        customer_source string, account_category string, account_type string, currency_code string,
        total_balance decimal(18,2), foreign_balance decimal(18,2),
        deposit struct<business_stream: string, interest_rate: decimal(18,4), tenor: int,
            maturity_date: date, automatic_rollover: string, is_early_redemption: boolean>
    """,
    "bank_transactions": """
        transaction_id string, customer_id string, transaction_datetime timestamp_ntz,
        transaction_status string, debit_credit_flag string, transaction_category string,
        payment_service_type string, transaction_amount decimal(18,2), foreign_currency string,
        foreign_amount decimal(18,2), exchange_rate decimal(18,4), note string
    """,
}
