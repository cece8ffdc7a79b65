-- uses: described_offers, application_events
WITH offered AS (
    FROM described_offers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY business_date DESC, created_at DESC NULLS LAST, loan_offer_id
    ) = 1
), applied AS (
    SELECT customer_id, count(DISTINCT application_id) AS applications,
        count(DISTINCT application_id) FILTER (status IN ('ACTIVATED', 'Approve')) AS approved_applications,
        count(DISTINCT application_id) FILTER (status = 'REJECTED') AS rejected_applications
    FROM offered
    LEFT JOIN application_events USING (customer_id)
    GROUP BY ALL
), newest AS (
    SELECT lfs_customer_id AS customer_id, deal_reference, status, start_date, plafond,
        max(days_past_due) OVER (PARTITION BY deal_reference) AS worst
    FROM loan_snapshots
    QUALIFY business_date = max(business_date) OVER (PARTITION BY deal_reference)
)
SELECT customer_id, loan_offer_id, product_code, risk_bracket, limit_offer,
    expires_at < TIMESTAMP '2025-11-10' AS is_expired, applications, approved_applications, rejected_applications,
    count(deal_reference) AS loans, count(*) FILTER (status = 'ACTIVE') AS active_loans,
    count(*) FILTER (status = 'CLOSED') AS closed_loans, min(start_date) AS first_loan_date,
    max(start_date) AS last_loan_date, max(plafond) AS loan_amount_max, coalesce(sum(plafond), 0) AS loan_amount_sum,
    coalesce(sum(plafond) FILTER (status = 'ACTIVE'), 0) AS active_amount_sum,
    coalesce(sum(plafond), 0) / nullif(any_value(limit_offer), 0) AS all_time_utilisation,
    coalesce(sum(plafond) FILTER (status = 'ACTIVE'), 0) / nullif(any_value(limit_offer), 0) AS active_utilisation,
    max(worst) AS max_dpd
FROM offered
JOIN applied USING (customer_id)
LEFT JOIN newest USING (customer_id)
GROUP BY ALL
