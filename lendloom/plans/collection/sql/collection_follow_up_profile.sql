-- uses: due_date_call_counters, loan_origination_scores
SELECT last_call_offset IS NOT NULL AS followed_up, partner_name, count(*) AS loans,
    avg(plafond) AS avg_plafond, avg(ews_score) AS avg_ews_score,
    count(*) FILTER (risk_group = 'H') AS high_risk, count(*) FILTER (risk_group = 'M') AS medium_risk,
    count(*) FILTER (risk_group = 'L') AS low_risk, avg(pickups / nullif(total_calls, 0)) AS avg_pickup_rate
FROM collection_population
JOIN due_date_call_counters USING (deal_reference)
JOIN loan_origination_scores USING (deal_reference)
WHERE flag_bad_customer = 1 AND call_timing = 'after_due'
GROUP BY ALL
