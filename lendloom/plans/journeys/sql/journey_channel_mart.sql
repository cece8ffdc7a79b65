-- uses: journey_stage_summary, channel_touch_counters
SELECT *
FROM journey_stage_summary
JOIN channel_touch_counters USING (business_date, customer_id)
