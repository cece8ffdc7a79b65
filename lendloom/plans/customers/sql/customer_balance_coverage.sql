-- uses: customer_holdings
SELECT business_date, customer_source, count(*) AS customers, count(deposits) AS customers_with_balance,
    coalesce(sum(accounts), 0)::BIGINT AS accounts, coalesce(sum(deposits), 0) AS total_balance,
    100 * customers_with_balance / customers AS coverage_pct
FROM customer_holdings
WHERE customer_status = 'ACTIVE'
GROUP BY business_date, customer_source
