-- uses: customer_holdings
SELECT business_date, partner_name, customer_source, count(*) AS customers_acquired,
    sum(deposits) AS total_value, avg(deposits) AS avg_customer_value,
    100 * customers_acquired / sum(customers_acquired) OVER (PARTITION BY business_date) AS market_share_pct
FROM customer_holdings
WHERE is_newcomer AND accounts > 0
GROUP BY business_date, partner_name, customer_source
