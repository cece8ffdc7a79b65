-- uses: call_log_cleaning, call_status_classes, loan_pushes
SELECT 'Collection_Call' AS activity_type, card_no AS loan_reference, call_day AS activity_date,
    called_at AS activity_time, c.status, status_category AS category,
    CASE WHEN contains(campaign_name, 'IVR') THEN 'IVR/Robocall'
        WHEN contains(c.status, 'WA -') THEN 'Messenger'
        ELSE if(campaign_name IS NULL, 'Manual Call', 'Predictive Dialer Call') END AS channel,
    coalesce(dpd, 0) > 0 AS is_dpd, collector, person_contacted
FROM call_log_cleaning c
JOIN call_status_classes s ON s.status IS NOT DISTINCT FROM c.status
WHERE card_no IS NOT NULL
UNION ALL
SELECT 'Push_Notification', linked_loan, created_at::DATE, created_at, notification_status,
    if(is_overdue, 'push_dpd', 'push_reminder'), 'Push_Notification', is_overdue, NULL, NULL
FROM loan_pushes
WHERE linked_loan IS NOT NULL
