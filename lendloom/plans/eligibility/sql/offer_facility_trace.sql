-- uses: described_offers, person_latest_facility
SELECT business_date, customer_id, id_number, created_at::DATE AS created_date,
    expires_at::DATE AS expires_date, start_date, if(facilities IS NULL, 0, 1) AS flag_disburse,
    if(start_date BETWEEN created_date AND expires_date, 1, 0) AS takeup_inclusive,
    if(start_date BETWEEN created_date + 1 AND expires_date, 1, 0) AS takeup_plus_one,
    if(start_date BETWEEN key_date + 1 AND last_day(key_date), 1, 0) AS takeup_same_month
FROM (
    SELECT DISTINCT ON (business_date, customer_id) *
    FROM described_offers
    WHERE agreement_agreed_at >= created_at
    ORDER BY expires_at DESC NULLS LAST, created_at DESC
)
JOIN customer_snapshots USING (business_date, customer_id)
LEFT JOIN person_latest_facility USING (business_date, id_number)
WHERE customer_source = 'LFS'
