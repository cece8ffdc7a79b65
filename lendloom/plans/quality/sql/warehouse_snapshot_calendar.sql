WITH loaded (table_name, snapshot_date, loaded_rows) AS (
    SELECT 'customer_snapshots', business_date, count(*) FROM customer_snapshots GROUP BY 2
    UNION ALL SELECT 'offer_snapshots', business_date, count(*) FROM offer_snapshots GROUP BY 2
    UNION ALL SELECT 'facility_snapshots', business_date, count(*) FROM facility_snapshots GROUP BY 2
    UNION ALL SELECT 'loan_snapshots', business_date, count(*) FROM loan_snapshots GROUP BY 2
    UNION ALL SELECT 'account_balances', full_date, count(*) FROM account_balances GROUP BY 2
), days AS (
    SELECT table_name, unnest(generate_series(
        least(min(snapshot_date), DATE '2025-10-31'), greatest(max(snapshot_date), DATE '2025-11-10'), INTERVAL 1 DAY
    ))::DATE AS snapshot_date
    FROM unnest(['customer_snapshots', 'offer_snapshots', 'facility_snapshots', 'loan_snapshots', 'account_balances'])
        AS watched (table_name)
    LEFT JOIN loaded USING (table_name)
    GROUP BY table_name
), expected AS (
    SELECT table_name, snapshot_date, coalesce(loaded_rows, 0) AS row_count
    FROM loaded
    FULL JOIN (FROM days WHERE snapshot_date = last_day(snapshot_date)) USING (table_name, snapshot_date)
)
SELECT *, 100 * (row_count - lag(row_count) OVER by_date) / nullif(lag(row_count) OVER by_date, 0) AS growth_pct
FROM expected
WINDOW by_date AS (PARTITION BY table_name ORDER BY snapshot_date)
