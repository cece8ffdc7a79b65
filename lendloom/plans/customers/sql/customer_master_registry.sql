SELECT id_number AS master_key,
    list(struct_pack(customer_id, customer_source, customer_start_date) ORDER BY customer_id)
        AS customer_records,
    min(customer_start_date) AS first_relationship_date, count(DISTINCT customer_source) AS platform_count,
    coalesce(sum(total_balance), 0) AS total_relationship_balance
FROM customer_snapshots
WHERE business_date = DATE '2025-11-10' AND customer_status = 'ACTIVE' AND id_number IS NOT NULL
GROUP BY ALL
