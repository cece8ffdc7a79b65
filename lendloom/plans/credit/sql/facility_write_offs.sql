-- uses: facility_credit_status
WITH write_offs AS (
    SELECT facility_reference, business_date AS booked_on, -coalesce(write_off_amount, 0) AS lost,
        -coalesce(recovery_amount, 0) AS recovered
    FROM loan_snapshots
    WHERE business_date = least(last_day(business_date), DATE '2025-11-10') AND close_reason = 'WO'
        AND last_day(closed_date) = last_day(business_date)
)
SELECT business_date, facility_reference, max(if(booked_on = business_date, 1, 0)) AS is_wo,
    count(*) FILTER (booked_on = business_date) AS wo_loans,
    sum(if(booked_on = business_date, lost, 0)) AS wo_amount, last_day(min(booked_on)) AS wo_date_ever,
    CASE WHEN business_date >= wo_date_ever THEN sum(lost) END AS wo_amount_ever,
    CASE WHEN business_date >= wo_date_ever THEN sum(recovered) END AS recovery_amount_ever
FROM facility_credit_status
LEFT JOIN write_offs USING (facility_reference)
GROUP BY business_date, facility_reference
