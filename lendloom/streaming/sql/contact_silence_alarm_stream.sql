-- uses: contact_volume_alert_stream
WITH closed AS (
    SELECT day::DATE AS activity_date, coalesce(calls, 0) AS calls, coalesce(pushes, 0) AS pushes
    FROM generate_series(DATE '2024-10-01', DATE '2025-11-09', INTERVAL 1 DAY) AS calendar (day)
    LEFT JOIN contact_volume_alert_stream ON activity_date = day
), logs AS (
    SELECT *, 'Collection_Call' AS activity_type, 'CRITICAL: Zero activity' AS alarm, calls AS volume FROM closed
    UNION ALL
    SELECT *, 'Push_Notification', 'ALERT: No notifications', pushes FROM closed
)
SELECT activity_date, activity_type, dayname(activity_date) AS day_of_week, alarm, calls + pushes = 0 AS both_silent,
    (activity_date - coalesce(max(activity_date) FILTER (volume > 0) OVER so_far, DATE '2024-09-30'))::INT
        AS silent_days
FROM logs
WINDOW so_far AS (PARTITION BY activity_type ORDER BY activity_date)
QUALIFY volume = 0
