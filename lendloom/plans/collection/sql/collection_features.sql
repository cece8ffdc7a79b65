-- uses: loan_call_segment_counters, loan_call_timing, loan_notification_counters, loan_origination_scores
SELECT *
FROM collection_population
JOIN loan_origination_scores USING (deal_reference)
JOIN (
    PIVOT loan_call_segment_counters
    ON segment IN ('pred', 'manual', 'rpc', 'tpc', 'main', 'emerg', 'office')
    USING max(total_calls) AS total_calls
    GROUP BY deal_reference
) USING (deal_reference)
JOIN loan_call_timing USING (deal_reference)
JOIN loan_notification_counters USING (deal_reference)
