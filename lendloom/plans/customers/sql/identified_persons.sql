SELECT id_number,
    string_agg(customer_source, ' > ' ORDER BY customer_start_date NULLS FIRST, customer_source) AS path,
    count(DISTINCT customer_source) AS platform_count, count(*) AS records,
    coalesce(sum(total_balance), 0) AS balance, max(customer_start_date) - min(customer_start_date) AS days
FROM customer_snapshots
WHERE business_date = DATE '2025-08-31' AND customer_status = 'ACTIVE' AND id_number <> repeat('0', 16)
GROUP BY ALL
