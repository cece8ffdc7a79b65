-- uses: offer_base_snapshot
WITH evaluated AS (
    SELECT business_date, feed, customer_id, min(waterfall_failure_step[:2])::INT AS step
    FROM whitelist_history
    WHERE business_date >= DATE '2025-01-01' AND customer_id IS NOT NULL AND waterfall_failure_step GLOB '[0-9][0-9].*'
    GROUP BY business_date, feed, customer_id
)
SELECT business_date, feed, step, count(*) AS customers,
    sum(count(*)) OVER (PARTITION BY business_date, feed ORDER BY step DESC) AS entering,
    if(step < 99, 100 * customers / entering, NULL) AS rejection_pct,
    count(*) FILTER (EXISTS (
        FROM offer_base_snapshot o
        WHERE o.customer_id = e.customer_id AND last_day(o.business_date) = last_day(e.business_date)
    )) AS customers_with_offer
FROM evaluated e
GROUP BY business_date, feed, step
