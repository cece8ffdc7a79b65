WITH monthly AS (
    SELECT *, -coalesce(outstanding_balance, 0) AS owed,
        if(cif IS NULL, NULL, min(start_date) OVER (PARTITION BY business_date, cif)) AS first_day
    FROM loan_snapshots
    LEFT JOIN (SELECT DISTINCT business_date, facility_reference, cif FROM facility_snapshots)
        USING (business_date, facility_reference)
    WHERE business_date = least(last_day(business_date), DATE '2025-11-10')
)
SELECT business_date, deal_reference, facility_reference, cif, deal_type, mob,
    strftime(start_date, '%Y-%m') AS cohort_month, plafond,
    if(max(days_past_due) OVER so_far > 0, 1, 0) AS acct_xdpd_ever,
    if(max(days_past_due) OVER so_far > 3, 1, 0) AS acct_3dpd_ever,
    if(max(days_past_due) OVER so_far > 7, 1, 0) AS acct_7dpd_ever,
    if(max(days_past_due) OVER so_far > 10, 1, 0) AS acct_10dpd_ever,
    if(max(days_past_due) OVER so_far > 15, 1, 0) AS acct_15dpd_ever,
    if(max(days_past_due) OVER so_far > 30, 1, 0) AS acct_30dpd_ever,
    if(max(days_past_due) OVER so_far > 60, 1, 0) AS acct_60dpd_ever,
    if(max(days_past_due) OVER so_far > 90, 1, 0) AS acct_90dpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 0) OVER so_far, 0) AS balance_xdpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 3) OVER so_far, 0) AS balance_3dpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 7) OVER so_far, 0) AS balance_7dpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 10) OVER so_far, 0) AS balance_10dpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 15) OVER so_far, 0) AS balance_15dpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 30) OVER so_far, 0) AS balance_30dpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 60) OVER so_far, 0) AS balance_60dpd_ever,
    coalesce(arg_min(owed, business_date) FILTER (days_past_due > 90) OVER so_far, 0) AS balance_90dpd_ever,
    ['REPEAT', 'NEW'][1 + (start_date <= first_day + 30)::INT] AS flag_new_repeat_v1,
    ['REPEAT', 'NEW'][1 + (start_date = first_day)::INT] AS flag_new_repeat_v2,
    ['REPEAT', 'NEW'][1 + (last_day(start_date) = last_day(facility_start_date))::INT] AS flag_new_repeat_v3
FROM monthly
WINDOW so_far AS (PARTITION BY deal_reference ORDER BY business_date)
