-- uses: studied_calls, call_status_classes
WITH segmented AS (
    SELECT deal_reference, collector, status_category, unnest([
        if(starts_with(remark, 'Predictive'), 'pred', 'manual'),
        CASE person_contacted WHEN 'RPC' THEN 'rpc' WHEN 'TPC' THEN 'tpc' END,
        CASE phone_type WHEN 'Main Phone' THEN 'main' WHEN 'Emergency Contact' THEN 'emerg'
            WHEN 'Office' THEN 'office' END
    ]) AS segment
    FROM studied_calls c
    JOIN call_status_classes s ON s.status IS NOT DISTINCT FROM c.status
    WHERE in_first_month
)
SELECT deal_reference, segment, count(status_category) AS total_calls,
    count(*) FILTER (status_category = 'commitment_payment') AS commitment_payment,
    count(*) FILTER (status_category = 'unsuccessful_call') AS unsuccessful_call,
    count(*) FILTER (status_category = 'successful_no_commit') AS successful_no_commit,
    count(*) FILTER (status_category = 'data_info') AS data_info,
    count(*) FILTER (status_category = 'workflow') AS workflow,
    count(*) FILTER (status_category = 'alt_channel') AS alt_channel,
    count(*) FILTER (status_category = 'complaint') AS complaint,
    CASE WHEN total_calls > 0 THEN count(DISTINCT collector) END AS collectors
FROM (
    SELECT deal_reference, unnest(['pred', 'manual', 'rpc', 'tpc', 'main', 'emerg', 'office']) AS segment
    FROM collection_population
)
LEFT JOIN segmented USING (deal_reference, segment)
GROUP BY deal_reference, segment
