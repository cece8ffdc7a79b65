WITH offers AS (
    SELECT DISTINCT ON (customer_id) customer_id, created_at::DATE AS created, expires_at::DATE AS expires
    FROM offer_snapshots
    WHERE business_date = DATE '2025-08-31' AND created_at IS NOT NULL AND offer_status <> 'BLOCKED'
        AND expires_at >= DATE '2025-08-01'
        AND (agreement_agreed_at IS NULL OR agreement_agreed_at >= DATE '2025-08-31')
    ORDER BY created_at DESC, expires_at DESC
)
SELECT customer_id, event_time::DATE AS notification_date, event_name, campaign_name, campaign_type,
    notification_date BETWEEN created AND expires AS in_offer_period,
    (notification_date - created)::INT AS days_from_offer,
    min(notification_date) OVER (PARTITION BY customer_id) AS first_notification_date,
    max(notification_date) OVER (PARTITION BY customer_id) AS last_notification_date
FROM offers
JOIN app_events USING (customer_id)
WHERE event_time >= DATE '2025-03-01' AND contains(upper(campaign_name), 'DL')
