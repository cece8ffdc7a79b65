SELECT loan_offer_id, customer_id, product_code, offer_status, updated_at, expires_at, agreement_agreed_at,
    min(business_date) OVER (PARTITION BY loan_offer_id) AS first_seen, business_date AS last_seen,
    business_date = max(business_date) OVER () AS is_current
FROM offer_snapshots
QUALIFY row_number() OVER (PARTITION BY loan_offer_id ORDER BY business_date DESC) = 1
