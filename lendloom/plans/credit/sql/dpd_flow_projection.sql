-- uses: dpd_flow_rates
WITH RECURSIVE states AS (
    SELECT unnest([
        'CURRENT', '1-30', '31-60', '61-90', '91-120', '121-150', '151-180', '181+', 'PAID', 'WO'
    ]) AS state
), rates AS (
    SELECT a.state AS origin, b.state AS target,
        coalesce(sum(if(to_state = b.state, loans, 0)) / sum(loans), (a.state = b.state)::DOUBLE) AS rate
    FROM states a
    JOIN states b ON true
    LEFT JOIN dpd_flow_rates ON from_state = a.state
    GROUP BY a.state, b.state
), ahead AS (
    SELECT 0 AS months_ahead, state, count(deal_reference)::DOUBLE AS expected_loans
    FROM states
    LEFT JOIN (FROM loan_states QUALIFY business_date = max(business_date) OVER ()) USING (state)
    GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_loans * rate)
    FROM ahead
    JOIN rates ON origin = state
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM ahead
