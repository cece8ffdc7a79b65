-- uses: described_offers
SELECT business_date, loan_offer_id, customer_id, product_code, risk_bracket, created_at, limit_offer,
    key_date,
    CASE WHEN last_day(created_at) < last_day(business_date) THEN 'carry over' ELSE 'new' END AS source
FROM described_offers
WHERE is_reported AND is_open
QUALIFY rank() OVER (
    PARTITION BY customer_id, business_date ORDER BY created_at DESC NULLS LAST, updated_at DESC NULLS LAST
) = 1
