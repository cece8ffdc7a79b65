SELECT c.*, b.accounts, b.deposits, last_day(customer_start_date) = business_date AS is_newcomer
FROM customer_snapshots c
LEFT JOIN (
    SELECT full_date AS business_date, customer_id, count(*) AS accounts,
        coalesce(sum(total_balance), 0) AS deposits
    FROM account_balances
    WHERE source_table = 'CORE'
    GROUP BY ALL
) b USING (business_date, customer_id)
WHERE business_date = last_day(business_date)
