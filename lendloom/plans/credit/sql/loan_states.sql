SELECT business_date, deal_reference, outstanding_balance,
    CASE
        WHEN status = 'CLOSED' THEN if(close_reason = 'WO', 'WO', 'PAID')
        WHEN days_past_due > 180 THEN '181+'
        WHEN days_past_due > 0
            THEN concat((days_past_due - 1) // 30 * 30 + 1, '-', (days_past_due - 1) // 30 * 30 + 30)
        ELSE 'CURRENT'
    END AS state
FROM loan_snapshots
WHERE business_date = last_day(business_date)
