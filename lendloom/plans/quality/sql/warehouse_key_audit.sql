WITH keyed (table_name, key, content) AS (
    SELECT 'customer_snapshots', [business_date::TEXT, customer_id], t::TEXT FROM customer_snapshots t
    UNION ALL SELECT 'offer_snapshots', [business_date::TEXT, loan_offer_id], t::TEXT FROM offer_snapshots t
    UNION ALL SELECT 'facility_snapshots', [business_date::TEXT, facility_reference], t::TEXT FROM facility_snapshots t
    UNION ALL SELECT 'loan_snapshots', [business_date::TEXT, deal_reference], t::TEXT FROM loan_snapshots t
    UNION ALL SELECT 'account_balances', [full_date::TEXT, source_table, account_number], t::TEXT
        FROM account_balances t
    UNION ALL SELECT 'notifications', [notification_id], t::TEXT FROM notifications t
    UNION ALL SELECT 'bank_transactions', [transaction_id], t::TEXT FROM bank_transactions t
), tables AS (
    SELECT unnest([
        'customer_snapshots', 'offer_snapshots', 'facility_snapshots', 'loan_snapshots', 'account_balances',
        'notifications', 'bank_transactions'
    ]) AS table_name
)
SELECT table_name, count(key) AS total_rows, count(DISTINCT key) AS distinct_keys,
    count(*) FILTER (list_count(key) < len(key)) AS null_key_rows,
    count(DISTINCT key) FILTER (variants > 1) AS conflicting_keys,
    CASE WHEN null_key_rows > 0 OR conflicting_keys > 0 THEN 'failed'
        WHEN total_rows = distinct_keys THEN 'unique' ELSE 'repeats' END AS verdict
FROM tables
LEFT JOIN (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY table_name, key) AS variants FROM keyed
) USING (table_name)
GROUP BY table_name
