-- uses: eligible_offer_panel
WITH touches AS (
    SELECT customer_id, event_time::DATE AS day,
        CASE WHEN campaign_type IN ('Mobile Push - Android', 'Mobile Push - iOS', 'Push') THEN 'push'
            WHEN campaign_type IN ('App Inbox', 'NotificationInbox') THEN 'bell'
            WHEN campaign_type IN ('InApp', 'Email') THEN lower(campaign_type) END AS channel,
        regexp_matches(upper(event_name), if(campaign_type = 'InApp', 'SENT|VIEWED', 'SENT')) AS sent
    FROM app_events
    WHERE contains(upper(campaign_name), 'DL') AND (sent OR contains(upper(event_name), 'CLICK'))
    UNION ALL
    SELECT customer_id, unnest([sent_at, read_at])::DATE, 'wa', unnest([true, false])
    FROM notifications
    WHERE notification_source = 'WA'
)
SELECT business_date, p.customer_id,
    count(*) FILTER (channel = 'push' AND sent) AS push_sent_count,
    count(*) FILTER (channel = 'push' AND NOT sent) AS push_click_count,
    min(day) FILTER (channel = 'push') AS push_first_date,
    max(day) FILTER (channel = 'push') AS push_last_date,
    count(*) FILTER (channel = 'bell' AND sent) AS bell_sent_count,
    count(*) FILTER (channel = 'bell' AND NOT sent) AS bell_click_count,
    min(day) FILTER (channel = 'bell') AS bell_first_date,
    max(day) FILTER (channel = 'bell') AS bell_last_date,
    count(*) FILTER (channel = 'inapp' AND sent) AS inapp_sent_count,
    count(*) FILTER (channel = 'inapp' AND NOT sent) AS inapp_click_count,
    min(day) FILTER (channel = 'inapp') AS inapp_first_date,
    max(day) FILTER (channel = 'inapp') AS inapp_last_date,
    count(*) FILTER (channel = 'email' AND sent) AS email_sent_count,
    count(*) FILTER (channel = 'email' AND NOT sent) AS email_click_count,
    min(day) FILTER (channel = 'email') AS email_first_date,
    max(day) FILTER (channel = 'email') AS email_last_date,
    count(*) FILTER (channel = 'wa' AND sent) AS wa_sent_count,
    count(*) FILTER (channel = 'wa' AND NOT sent) AS wa_click_count,
    min(day) FILTER (channel = 'wa') AS wa_first_date,
    max(day) FILTER (channel = 'wa') AS wa_last_date
FROM eligible_offer_panel p
LEFT JOIN touches t
    ON t.customer_id = p.customer_id AND day > created_date AND day < coalesce(start_date, expires_date)
GROUP BY ALL
