SELECT strftime(start_date, '%Y-%m') AS cohort_month, mob, count(*) AS cohort_size,
    count(*) FILTER (status = 'ACTIVE') AS active_loans,
    count(*) FILTER (status = 'CLOSED' AND close_reason = 'NORMAL') AS paid_loans,
    count(*) FILTER (status = 'CLOSED' AND close_reason = 'WO') AS wo_loans,
    count(*) FILTER (days_past_due > 30) AS defaulted, defaulted / cohort_size AS default_rate
FROM loan_snapshots
WHERE business_date = last_day(business_date) AND start_date IS NOT NULL AND mob IS NOT NULL
GROUP BY cohort_month, mob
