-- uses: facility_credit_status
WITH worst AS (
    SELECT facility_reference, max(days_past_due) AS days_past_due_max_ever
    FROM loan_snapshots
    WHERE business_date <= DATE '2025-11-10'
    GROUP BY ALL
)
SELECT business_date, facility_reference, count(deal_reference) AS total_loans,
    count(*) FILTER (l.status = 'ACTIVE') AS active_loans,
    max(start_date) FILTER (l.status = 'ACTIVE') AS latest_start_date,
    max(days_past_due) AS days_past_due_max, days_past_due_max_ever,
    sum(if(days_past_due > 0, -coalesce(outstanding_balance, 0), 0)) AS balance_xdpd,
    sum(if(days_past_due > 3, -coalesce(outstanding_balance, 0), 0)) AS balance_3dpd,
    sum(if(days_past_due > 10, -coalesce(outstanding_balance, 0), 0)) AS balance_10dpd,
    sum(if(days_past_due > 30, -coalesce(outstanding_balance, 0), 0)) AS balance_30dpd
FROM facility_credit_status
LEFT JOIN loan_snapshots l USING (business_date, facility_reference)
LEFT JOIN worst USING (facility_reference)
GROUP BY ALL
