WITH used (table_name, column_name, id) AS (
    SELECT 'offer_snapshots', 'customer_id', customer_id FROM offer_snapshots
    UNION ALL SELECT 'whitelist_history', 'customer_id', customer_id FROM whitelist_history
    UNION ALL SELECT 'risk_scores', 'customer_id', customer_id FROM risk_scores
    UNION ALL SELECT 'facility_snapshots', 'cif', cif FROM facility_snapshots
    UNION ALL SELECT 'loan_snapshots', 'lfs_customer_id', lfs_customer_id FROM loan_snapshots
    UNION ALL SELECT 'notifications', 'customer_id', customer_id FROM notifications
    UNION ALL SELECT 'app_events', 'customer_id', customer_id FROM app_events
    UNION ALL SELECT 'account_balances', 'customer_id', customer_id FROM account_balances
    UNION ALL SELECT 'bank_transactions', 'customer_id', customer_id FROM bank_transactions
    UNION ALL SELECT 'loan_snapshots', 'facility_reference', facility_reference FROM loan_snapshots
    UNION ALL SELECT 'collection_calls', 'card_no', card_no FROM collection_calls
), checked AS (
    SELECT *,
        CASE column_name WHEN 'card_no' THEN 'loan_snapshots' WHEN 'facility_reference' THEN 'facility_snapshots'
            ELSE 'customer_snapshots' END AS target,
        CASE target
            WHEN 'loan_snapshots' THEN id IN (SELECT deal_reference FROM loan_snapshots)
            WHEN 'facility_snapshots' THEN id IN (SELECT facility_reference FROM facility_snapshots)
            ELSE id IN (SELECT customer_id FROM customer_snapshots)
        END AS found
    FROM used
)
SELECT table_name, column_name, target, count(*) AS total_rows, count(*) - count(id) AS null_rows,
    count(id) FILTER (NOT found) AS orphan_rows, count(DISTINCT id) FILTER (NOT found) AS orphan_ids,
    100 * count(*) FILTER (found) / count(*) AS coverage_pct
FROM checked
GROUP BY ALL
