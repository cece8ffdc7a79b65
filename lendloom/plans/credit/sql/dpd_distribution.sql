SELECT business_date, count(*) AS total_active_loans, count(*) FILTER (days_past_due = 0) AS current_loans,
    count(*) FILTER (ceil(days_past_due / 30) = 1) AS dpd1_30,
    count(*) FILTER (ceil(days_past_due / 30) = 2) AS dpd31_60,
    count(*) FILTER (ceil(days_past_due / 30) > 2) AS dpd60_plus
FROM loan_snapshots
WHERE status = 'ACTIVE'
GROUP BY ALL
