-- uses: offer_campaign_attribution
SELECT business_date, campaign_segment, count(*) AS offers, count(DISTINCT customer_id) AS customers,
    100 * customers / sum(customers) OVER (PARTITION BY business_date) AS pct_of_date,
    count(DISTINCT customer_id) FILTER (matched_offset = 0) AS found_same_month,
    count(DISTINCT customer_id) FILTER (matched_offset = -1) AS found_previous_month,
    count(DISTINCT customer_id) FILTER (matched_offset = 1) AS found_next_month,
    count(DISTINCT customer_id) FILTER (matched_offset = -2) AS found_two_months_back,
    count(DISTINCT customer_id) FILTER (matched_offset IS NULL) AS not_found,
    campaign_segment = 'Unknown'
        AND 5 * offers > sum(offers) OVER (PARTITION BY business_date) AS unknown_alert
FROM offer_campaign_attribution
GROUP BY business_date, campaign_segment
