-- uses: channel_touch_counters
WITH per_channel AS (
    SELECT flag_takeup, unnest(['push', 'bell', 'inapp', 'email', 'wa']) AS channel,
        unnest([push_sent_count, bell_sent_count, inapp_sent_count, email_sent_count, wa_sent_count]) AS messages,
        unnest([push_click_count, bell_click_count, inapp_click_count, email_click_count, wa_click_count]) AS clicked
    FROM eligible_offer_panel
    JOIN channel_touch_counters USING (business_date, customer_id)
)
SELECT channel, flag_takeup, count(*) AS offers, count(nullif(messages, 0)) AS offers_reached,
    sum(messages)::BIGINT AS sent, sum(clicked)::BIGINT AS clicks, 100 * offers_reached / offers AS reach_pct,
    100 * clicks / nullif(sent, 0) AS click_rate_pct
FROM per_channel
GROUP BY channel, flag_takeup
