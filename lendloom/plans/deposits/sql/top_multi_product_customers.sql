WITH users AS (
    SELECT c.customer_start_date, c.customer_id, count(*) AS product_count, sum(b.total_balance) AS total_balance
    FROM customer_snapshots c
    JOIN account_balances b ON b.customer_id = c.customer_id AND b.full_date = c.business_date
    WHERE c.business_date = DATE '2025-08-31' AND c.customer_source = 'LFS' AND c.customer_status = 'ACTIVE'
        AND c.customer_start_date IS NOT NULL
        AND b.source_table = 'CORE' AND b.customer_source = 'LFS' AND b.total_balance > 0
    GROUP BY ALL
)
SELECT customer_start_date,
    row_number() OVER (
        PARTITION BY customer_start_date ORDER BY product_count DESC, total_balance DESC, customer_id
    )::INT AS place,
    customer_id, product_count, total_balance,
    if(product_count >= 5, 'HIGH_PRODUCT_USER', 'MEDIUM_PRODUCT_USER') AS product_user_category
FROM users
WHERE product_count >= 3
QUALIFY place <= 2
