-- uses: described_offers, person_latest_facility
WITH candidates AS (
    SELECT business_date, customer_id,
        coalesce(created_at::DATE IN (DATE '2025-03-26', DATE '2025-03-27'), false) AS early,
        if(early, DATE '2025-04-05', created_at::DATE) AS created_date, expires_at::DATE AS expires_date
    FROM described_offers
    WHERE business_date >= DATE '2025-01-31' AND business_date = last_day(business_date)
        AND offer_status <> 'BLOCKED' AND is_open
), latest AS (
    SELECT DISTINCT ON (business_date, customer_id) *
    FROM candidates
    WHERE NOT early OR business_date = DATE '2025-04-30'
    ORDER BY created_date DESC NULLS LAST, expires_date DESC
), labelled AS (
    SELECT business_date, customer_id, id_number, created_date, expires_date,
        if(last_day(created_date) < business_date, 1, 0) AS is_carry_over_offer,
        facility_reference, start_date,
        if(start_date BETWEEN created_date AND expires_date, 1, 0) AS flag_takeup
    FROM latest
    JOIN customer_snapshots USING (business_date, customer_id)
    LEFT JOIN person_latest_facility USING (business_date, id_number)
    WHERE customer_source = 'LFS' AND id_number IS NOT NULL
)
SELECT *
FROM labelled
QUALIFY NOT bool_or(facility_reference IS NOT NULL AND flag_takeup = 0) OVER (PARTITION BY id_number)
