SELECT DISTINCT *,
    CASE WHEN regexp_full_match(limit_text, '[0-9]{1,15}(\.[0-9]{1,2})?')
        THEN TRY_CAST(limit_text AS DECIMAL(18, 2)) END AS limit_offer,
    CASE WHEN date_diff('month', created_at, expires_at) = 1 THEN created_at::DATE
        ELSE (expires_at - INTERVAL 1 MONTH)::DATE END AS key_date,
    last_day(expires_at) >= business_date
        AND coalesce(last_day(agreement_agreed_at) >= business_date, true) AS is_open,
    offer_status = 'ENABLED' AND customer_id IS NOT NULL
        AND business_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-10'
        AND business_date IN (last_day(business_date), DATE '2025-11-10') AS is_reported
FROM (
    SELECT *, coalesce(installment_initial_facility_limit, overdraft_initial_facility_limit) AS limit_text
    FROM offer_snapshots
)
