-- uses: studied_pushes
SELECT cohort_month, notification_code, count(*) AS sent, count(*) FILTER (day_offset < 0) AS sent_before_due,
    sent - sent_before_due AS sent_after_due, min(day_offset) AS earliest_days_from_due,
    max(day_offset) AS latest_days_from_due, avg(day_offset) AS avg_days_from_due
FROM studied_pushes
GROUP BY cohort_month, notification_code
