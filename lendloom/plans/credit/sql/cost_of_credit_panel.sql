-- uses: facility_write_offs, facility_delinquent_balances
WITH borrowers AS (
    SELECT lp.customer_id AS cif, lp.id_number, max(app.customer_id) AS customer_id_lfs
    FROM customer_snapshots lp
    LEFT JOIN customer_snapshots app
        ON app.id_number = lp.id_number AND app.business_date = lp.business_date
        AND app.customer_source = 'LFS'
    WHERE lp.business_date = DATE '2025-11-10' AND lp.customer_source = 'LP'
    GROUP BY ALL
), panel AS (
    SELECT *, business_date >= wo_date_ever AS lost
    FROM facility_credit_status
    JOIN facility_write_offs USING (business_date, facility_reference)
    JOIN facility_delinquent_balances USING (business_date, facility_reference)
)
SELECT business_date, facility_reference, id_number, customer_id_lfs,
    if(status = 'ACTIVE', 'ACTIVE', if(status = 'CLOSED' AND lost, 'WO', 'INACTIVE')) AS status_final,
    panel.* EXCLUDE (business_date, facility_reference, lost) REPLACE (
        if(lost, days_past_due_max_ever, days_past_due_max) AS days_past_due_max,
        if(lost, wo_amount_ever, balance_xdpd) AS balance_xdpd,
        if(lost, wo_amount_ever, balance_3dpd) AS balance_3dpd,
        if(lost, wo_amount_ever, balance_10dpd) AS balance_10dpd,
        if(lost, wo_amount_ever, balance_30dpd) AS balance_30dpd
    )
FROM panel
LEFT JOIN borrowers USING (cif)
