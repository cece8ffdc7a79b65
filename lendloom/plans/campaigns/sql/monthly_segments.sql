-- uses: whitelist_segments
SELECT last_day(business_date) AS month_end, * EXCLUDE (business_date)
FROM whitelist_segments
QUALIFY row_number() OVER (
    PARTITION BY customer_id, last_day(business_date) ORDER BY campaign_segment, business_date DESC
) = 1
