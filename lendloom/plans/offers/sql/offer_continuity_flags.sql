-- uses: described_offers
WITH kept AS (
    SELECT DISTINCT customer_id, product_code, business_date
    FROM described_offers
    WHERE is_reported
    QUALIFY rank() OVER (
        PARTITION BY customer_id, business_date ORDER BY created_at NULLS FIRST, updated_at DESC NULLS LAST
    ) = 1
)
SELECT *,
    lag(business_date) OVER (PARTITION BY customer_id, product_code ORDER BY business_date) AS previous_date,
    CASE WHEN date_diff('month', previous_date, business_date) = 1 THEN 0 ELSE 1 END AS is_new_offer
FROM kept
