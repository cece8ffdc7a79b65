-- uses: offer_campaign_attribution
SELECT business_date, o.campaign_segment, o.campaign_category, count(DISTINCT o.customer_id) AS customers,
    count(DISTINCT s.customer_id) FILTER (s.campaign_category IS NULL) AS customers_without_category,
    100 * customers / sum(customers) OVER (PARTITION BY business_date, o.campaign_segment) AS pct_of_segment
FROM offer_campaign_attribution o
LEFT JOIN monthly_segments s
    ON s.customer_id = o.customer_id AND date_diff('month', business_date, month_end) = matched_offset
GROUP BY business_date, o.campaign_segment, o.campaign_category
