-- uses: loan_pushes
SELECT notification_code, hour(created_at)::INT AS send_hour, count(*) AS sent_count,
    count(*) FILTER (notification_status ILIKE 'read') AS read_count,
    (20000 * read_count // sent_count + 1) // 2 / 100 AS read_rate_pct
FROM loan_pushes
GROUP BY notification_code, send_hour
