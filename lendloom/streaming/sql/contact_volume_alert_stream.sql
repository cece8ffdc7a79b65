-- uses: dated_calls, loan_pushes
WITH called AS (
    SELECT call_day AS activity_date, count(*) AS dialled
    FROM dated_calls
    WHERE card_no IS NOT NULL AND call_day IS NOT NULL
    GROUP BY ALL
), pushed AS (
    SELECT created_at::DATE AS activity_date, count(*) AS sent, count(*) FILTER (is_overdue) AS overdue
    FROM loan_pushes
    GROUP BY ALL
)
SELECT activity_date, coalesce(dialled, 0) AS calls, coalesce(sent, 0) AS pushes,
    coalesce(overdue, 0) AS overdue_pushes,
    CASE WHEN calls >= 10000 THEN 'OK' WHEN calls > 0 THEN 'ALERT: Low volume'
        ELSE 'CRITICAL: Zero activity' END AS call_health,
    CASE WHEN pushes = 0 THEN 'ALERT: No notifications'
        WHEN overdue_pushes = 0 AND isodow(activity_date) <= 5 THEN 'ALERT: No overdue notices'
        ELSE 'OK' END AS push_health
FROM called
FULL JOIN pushed USING (activity_date)
