-- uses: application_events
SELECT strftime(created_at, '%Y-%m') AS offer_month, count(DISTINCT o.customer_id) AS customers_offered,
    count(DISTINCT a.customer_id) AS customers_applied,
    count(DISTINCT a.customer_id) FILTER (a.status = 'ACTIVATED') AS customers_approved,
    (20000 * customers_applied // customers_offered + 1) // 2 / 100 AS application_rate_pct,
    (20000 * customers_approved // nullif(customers_applied, 0) + 1) // 2 / 100 AS approval_rate_pct
FROM offer_snapshots o
LEFT JOIN application_events a ON a.customer_id = o.customer_id AND a.event_time >= o.created_at
WHERE o.customer_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY offer_month
