-- uses: collection_features
SELECT *
FROM collection_features
JOIN (
    PIVOT loan_call_segment_counters
    ON segment IN ('pred', 'manual', 'rpc', 'tpc', 'main', 'emerg', 'office')
    USING max(commitment_payment) AS commitment_payment, max(unsuccessful_call) AS unsuccessful_call,
        max(successful_no_commit) AS successful_no_commit, max(data_info) AS data_info,
        max(workflow) AS workflow, max(alt_channel) AS alt_channel, max(complaint) AS complaint,
        max(collectors) AS collectors
    GROUP BY deal_reference
) USING (deal_reference)
