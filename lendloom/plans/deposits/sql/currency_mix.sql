WITH held AS (
    SELECT * RENAME (total_balance AS balance),
        count(DISTINCT currency_code) OVER (PARTITION BY full_date, customer_id) AS currencies
    FROM account_balances
    WHERE source_table = 'CORE' AND customer_source = 'LFS' AND total_balance > 0
)
SELECT full_date, currency_code, count(*) AS accounts, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (currencies > 1) AS multi_currency_customers,
    sum(balance) AS total_balance,
    100 * accounts / sum(accounts) OVER (PARTITION BY full_date) AS pct_of_accounts,
    (100 * total_balance)::DOUBLE / sum(total_balance) OVER (PARTITION BY full_date) AS pct_of_balance,
    CASE WHEN count(account_type) > 0
        THEN array_to_string(list_sort(list_distinct(list(account_type)))[:10], '; ') END AS account_types,
    format('Rp {:,}', round(total_balance)::BIGINT) AS formatted_balance
FROM held
GROUP BY full_date, currency_code
