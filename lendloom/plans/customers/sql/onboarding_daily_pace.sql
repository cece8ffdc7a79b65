-- uses: customer_holdings
SELECT DISTINCT business_date, customer_source, customer_start_date,
    count(*) OVER (PARTITION BY customer_source, customer_start_date) AS customers,
    ((day(customer_start_date) + 6) // 7)::INT AS week_of_month,
    count(*) OVER (PARTITION BY business_date, customer_source ORDER BY customer_start_date) AS month_to_date
FROM customer_holdings
WHERE is_newcomer AND customer_status = 'ACTIVE'
