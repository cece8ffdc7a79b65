-- uses: unified_contact_log
SELECT loan_reference, count(*) FILTER (kind = 'phone') AS phone_call_count,
    min(activity_time) FILTER (kind = 'phone') AS phone_first_attempt,
    first(status ORDER BY activity_time DESC, status NULLS LAST)
        FILTER (kind = 'phone' AND activity_time IS NOT NULL) AS phone_last_status,
    count(*) FILTER (kind = 'message') AS wa_sent_count,
    count(*) FILTER (kind = 'message' AND status = 'WA - Read') AS wa_read_count,
    count(*) FILTER (kind = 'push') AS push_sent_count,
    count(*) FILTER (kind = 'push' AND status = 'READ') AS push_read_count,
    phone_call_count + wa_sent_count + push_sent_count AS total_contact_attempts,
    count(DISTINCT kind)::INT AS channels_used,
    wa_read_count + push_read_count + count(*) FILTER (
        kind = 'phone' AND category IN ('commitment_payment', 'successful_no_commit')
    ) > 0 AS contact_success
FROM (
    SELECT *,
        CASE channel WHEN 'Push_Notification' THEN 'push' WHEN 'Messenger' THEN 'message' ELSE 'phone' END AS kind
    FROM unified_contact_log
)
GROUP BY loan_reference
