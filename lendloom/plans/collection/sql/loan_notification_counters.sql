-- uses: studied_pushes
SELECT deal_reference, count(notification_code) AS total_notif_sent,
    count(*) FILTER (notification_status = 'READ') AS total_notif_read,
    count(*) FILTER (notification_status = 'UNREAD') AS total_notif_unread,
    count(*) FILTER (NOT is_overdue) AS reminder_sent,
    count(*) FILTER (NOT is_overdue AND notification_status = 'READ') AS reminder_read,
    total_notif_sent - reminder_sent AS dpd_sent, total_notif_read - reminder_read AS dpd_read
FROM collection_population
LEFT JOIN studied_pushes USING (deal_reference)
GROUP BY deal_reference
