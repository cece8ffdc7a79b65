-- uses: offer_base_snapshot, offer_disbursement_match
WITH offers AS (
    SELECT DISTINCT business_date, loan_offer_id, b.customer_id, key_date, agreement_agreed_at AS agreed, flag_disburse
    FROM offer_base_snapshot b
    JOIN offer_snapshots USING (business_date, loan_offer_id)
    JOIN offer_disbursement_match USING (business_date, loan_offer_id)
), dated (definition, offer_month, customer_id, flag_disburse) AS (
    SELECT 'snapshot', strftime(business_date, '%Y-%m'), customer_id, flag_disburse FROM offers
    UNION ALL SELECT 'effective', strftime(key_date, '%Y-%m'), customer_id, flag_disburse FROM offers
    UNION ALL SELECT 'agreement', strftime(agreed, '%Y-%m'), customer_id, flag_disburse FROM offers WHERE agreed NOTNULL
    UNION ALL SELECT 'all', NULL, customer_id, flag_disburse FROM offers
    UNION ALL SELECT 'same month', NULL, customer_id, flag_disburse FROM offers
        WHERE last_day(agreed) = last_day(business_date)
    UNION ALL SELECT unnest(['all', 'same month']), NULL, NULL, NULL
)
SELECT definition, offer_month, count(customer_id) AS records, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (flag_disburse = 1) AS customers_disbursed,
    (20000 * customers_disbursed + customers) // nullif(2 * customers, 0) / 100 AS take_up_rate_pct
FROM dated
GROUP BY definition, offer_month
