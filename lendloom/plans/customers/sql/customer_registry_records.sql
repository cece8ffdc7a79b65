-- uses: customer_master_registry
SELECT master_key, unnest(customer_records, recursive := true), first_relationship_date, platform_count,
    total_relationship_balance
FROM customer_master_registry
