WITH newest AS (
    SELECT DISTINCT ON (deal_reference, mob) * FROM loan_snapshots ORDER BY business_date DESC
)
SELECT l.deal_reference, l.lfs_customer_id AS customer_id, l.facility_start_date,
    strftime(l.facility_start_date, '%Y-%m') AS cohort_month, l.first_due_date AS due_date,
    day(l.maturity_date)::INT AS day_maturity, l.plafond, c.partner_name,
    (l.deal_reference IN (
        SELECT deal_reference FROM loan_snapshots WHERE mob = 1 AND acct_3dpd_max = 1
    ))::INT AS flag_bad_customer,
    m.acct_3dpd_max,
    CASE sign(m.acct_3dpd_max) WHEN 0 THEN 'Paid' WHEN 1 THEN 'Delinquent' ELSE 'Unknown' END AS payment_outcome
FROM newest l
LEFT JOIN newest m ON m.deal_reference = l.deal_reference AND m.mob = 1
LEFT JOIN customer_snapshots c
    ON c.customer_id = l.lfs_customer_id
    AND c.business_date = last_day(l.facility_start_date - INTERVAL 1 MONTH)
WHERE l.mob = 0 AND l.deal_type IN ('DL06', 'DL08')
    AND l.facility_start_date BETWEEN DATE '2024-10-02' AND DATE '2025-10-31'
    AND last_day(l.start_date) = last_day(l.facility_start_date)
