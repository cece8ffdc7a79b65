-- uses: offer_base_snapshot
WITH newest AS (
    SELECT DISTINCT ON (deal_reference) * FROM loan_snapshots WHERE mob = 0 ORDER BY business_date DESC
), drawn AS (
    SELECT lfs_customer_id, deal_type, facility_start_date, sum(plafond) AS plafond,
        max(plafond_facility) AS plafond_facility
    FROM newest
    WHERE deal_type IN ('DL06', 'DL08', 'DL09')
        AND business_date >= DATE '2025-01-01' AND facility_start_date >= DATE '2025-01-01'
    GROUP BY ALL
), in_cents AS (
    SELECT *, (plafond * 100)::HUGEINT AS used,
        nullif((plafond_facility::DECIMAL(38, 2) * 100)::HUGEINT, 0) AS granted
    FROM drawn
)
SELECT business_date, loan_offer_id, customer_id, (facility_start_date IS NOT NULL)::INT AS flag_disburse,
    facility_start_date, plafond, plafond_facility,
    (sign(used) * sign(granted) * ((200 * abs(used) + abs(granted)) // (2 * abs(granted))))::DECIMAL(36, 0)
        * 0.01 AS util_first
FROM offer_base_snapshot
LEFT JOIN in_cents
    ON lfs_customer_id = customer_id AND facility_start_date > key_date
    AND facility_start_date <= last_day(key_date)
QUALIFY row_number() OVER (
    PARTITION BY business_date, loan_offer_id ORDER BY facility_start_date, deal_type
) = 1
