-- uses: described_offers
SELECT business_date, loan_offer_id, customer_id, product_code, risk_bracket, created_at, limit_offer,
    key_date,
    CASE WHEN last_day(created_at) = last_day(business_date) THEN 'new' ELSE 'carry over' END AS source
FROM described_offers
WHERE is_reported AND created_at IS NOT NULL
    AND last_day(business_date) IN (last_day(created_at), last_day(updated_at))
QUALIFY rank() OVER (
    PARTITION BY customer_id, business_date, source ORDER BY created_at DESC, updated_at DESC NULLS LAST
) = 1
