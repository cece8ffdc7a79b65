SELECT full_date, account_category, account_type,
    count(*) FILTER (customer_source = 'LFS') AS lfs_accounts,
    count(DISTINCT customer_id) FILTER (customer_source = 'LFS') AS lfs_customers,
    sum(if(customer_source = 'LFS', total_balance, 0)) / 1e6 AS lfs_balance_millions,
    count(*) FILTER (customer_source = 'LEGACY') AS legacy_accounts,
    count(DISTINCT customer_id) FILTER (customer_source = 'LEGACY') AS legacy_customers,
    sum(if(customer_source = 'LEGACY', total_balance, 0)) / 1e6 AS legacy_balance_millions,
    count(*) FILTER (customer_source = 'SHARIA') AS sharia_accounts,
    count(DISTINCT customer_id) FILTER (customer_source = 'SHARIA') AS sharia_customers,
    sum(if(customer_source = 'SHARIA', total_balance, 0)) / 1e6 AS sharia_balance_millions,
    count(*) AS total_accounts, sum(total_balance) / 1e6 AS total_balance_millions
FROM account_balances
WHERE source_table = 'CORE' AND total_balance > 0 AND account_category IS NOT NULL
GROUP BY ALL
