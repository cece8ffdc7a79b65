SELECT transaction_category, payment_service_type, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS unique_customers, coalesce(sum(transaction_amount), 0) AS total_volume,
    avg(transaction_amount) AS avg_amount,
    transaction_count / nullif(unique_customers, 0) AS transactions_per_customer,
    count(*) FILTER (hour(transaction_datetime) BETWEEN 9 AND 17) AS business_hours_count,
    count(*) FILTER (isodow(transaction_datetime) > 5) AS weekend_count, transaction_count > 1000 AS significant
FROM bank_transactions
WHERE transaction_status = 'SUCCEED'
GROUP BY transaction_category, payment_service_type
