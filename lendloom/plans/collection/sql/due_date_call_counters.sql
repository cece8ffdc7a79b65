-- uses: studied_calls
SELECT deal_reference, call_timing, count(day_offset) AS total_calls,
    count(*) FILTER (status IN ('No Answer', 'EC - No answer', 'No Answer AutoDial')) AS no_answer,
    count(*) FILTER (status = 'Pickup') AS pickups,
    count(*) FILTER (status IN ('WA - Sent', 'WA - Read')) AS messenger,
    total_calls - no_answer - pickups - messenger AS other_calls, count(DISTINCT collector) AS collectors,
    max(day_offset) AS last_call_offset
FROM (SELECT deal_reference, unnest(['before_due', 'after_due']) AS call_timing FROM collection_population)
LEFT JOIN (
    SELECT *, if(day_offset < 0, 'before_due', 'after_due') AS call_timing
    FROM studied_calls
    WHERE day_offset IS NOT NULL
) USING (deal_reference, call_timing)
GROUP BY deal_reference, call_timing
