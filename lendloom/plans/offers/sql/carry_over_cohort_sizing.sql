-- uses: described_offers
WITH kept AS (
    SELECT *, coalesce(last_day(created_at) < business_date, false) AS carried
    FROM described_offers
    WHERE business_date = last_day(business_date) AND customer_id IS NOT NULL
        AND offer_status <> 'BLOCKED' AND is_open
    QUALIFY rank() OVER (
        PARTITION BY customer_id, business_date ORDER BY created_at DESC NULLS LAST, expires_at DESC
    ) = 1
)
SELECT business_date, count(*) AS total_active_offers, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (NOT carried) AS new_offers,
    count(*) FILTER (carried) AS carry_over_offers,
    count(*) FILTER (carried AND last_day(updated_at) = business_date) AS renewed_offers
FROM kept
GROUP BY ALL
