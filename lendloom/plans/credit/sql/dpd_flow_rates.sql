-- uses: loan_states
SELECT a.business_date, a.state AS from_state, b.state AS to_state, count(*) AS loans,
    -coalesce(sum(a.outstanding_balance), 0) AS balance,
    loans / sum(loans) OVER (PARTITION BY a.business_date, a.state) AS flow_rate
FROM loan_states a
JOIN loan_states b ON b.deal_reference = a.deal_reference AND b.business_date = last_day(a.business_date + 1)
WHERE a.state NOT IN ('PAID', 'WO')
GROUP BY a.business_date, a.state, b.state
