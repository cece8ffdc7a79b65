-- uses: loan_events
SELECT customer_id, stage, count(*) AS event_count, min(event_time) AS first_time,
    max(event_time) AS latest_time, first(event_name ORDER BY event_time DESC, event_name) AS latest_event_name
FROM loan_events
GROUP BY ALL
