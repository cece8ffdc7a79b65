-- uses: dated_calls
SELECT deal_reference, closed_date, close_reason, count(DISTINCT call_day) AS call_days,
    count(DISTINCT call_day) FILTER (call_day < closed_date) AS days_before_close,
    call_days - days_before_close AS days_after_close
FROM (FROM loan_snapshots QUALIFY business_date = max(business_date) OVER ()) l
LEFT JOIN dated_calls ON card_no = deal_reference
WHERE l.status = 'CLOSED' AND closed_date IS NOT NULL
GROUP BY deal_reference, closed_date, close_reason
