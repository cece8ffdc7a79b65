-- uses: facility_credit_status, loan_vintage_mart
WITH write_offs AS (
    FROM loan_snapshots
    WHERE business_date = least(last_day(business_date), DATE '2025-11-10') AND close_reason = 'WO'
        AND last_day(closed_date) = last_day(business_date)
), booked AS (
    SELECT business_date, facility_reference, min(deal_type) AS lost_type, count(recovery_amount) AS recoveries
    FROM write_offs
    GROUP BY ALL
), lifetime AS (
    SELECT facility_reference, count(DISTINCT deal_reference) AS wo_loans_ever FROM write_offs GROUP BY ALL
), drawn AS (
    SELECT business_date, facility_reference, min(deal_type) AS drawn_type, sum(COLUMNS('^balance_(x|3|10|30)dpd'))
    FROM loan_vintage_mart
    GROUP BY ALL
)
SELECT DISTINCT business_date, facility_reference, coalesce(deal_type, lost_type, drawn_type) AS deal_type,
    collectability AS collect_final, impairment_drawn, impairment_undrawn, wo_loans_ever,
    if(recoveries > 0, 1, 0) AS is_recovery,
    coalesce(balance_xdpd_ever, 0) AS balance_xdpd_ever,
    coalesce(balance_3dpd_ever, 0) AS balance_3dpd_ever,
    coalesce(balance_10dpd_ever, 0) AS balance_10dpd_ever,
    coalesce(balance_30dpd_ever, 0) AS balance_30dpd_ever
FROM facility_credit_status
JOIN facility_snapshots USING (business_date, facility_reference)
LEFT JOIN booked USING (business_date, facility_reference)
LEFT JOIN lifetime USING (facility_reference)
LEFT JOIN drawn USING (business_date, facility_reference)
