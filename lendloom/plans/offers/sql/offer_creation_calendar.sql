SELECT o.created_at::DATE AS offer_date, count(DISTINCT o.loan_offer_id) AS offers,
    count(DISTINCT o.customer_id) AS customers, count(DISTINCT c.customer_id) AS app_customers,
    min(c.customer_start_date) AS earliest_customer_start,
    max(c.customer_start_date) AS latest_customer_start
FROM offer_snapshots o
LEFT JOIN customer_snapshots c
    ON c.customer_id = o.customer_id AND c.business_date = o.business_date AND c.customer_source = 'LFS'
WHERE o.business_date = DATE '2025-11-10'
GROUP BY ALL
