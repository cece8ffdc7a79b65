SELECT transaction_datetime::DATE AS transaction_date, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS unique_customers, coalesce(sum(transaction_amount), 0) AS total_amount,
    sum(total_amount) OVER (ORDER BY transaction_date) AS running_total
FROM bank_transactions
WHERE customer_id IN (SELECT customer_id FROM customer_snapshots WHERE customer_source = 'LFS')
GROUP BY transaction_date
