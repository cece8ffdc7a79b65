WITH tested AS (
    SELECT customer_id, business_date
    FROM whitelist_history
    WHERE feed = 'CT'
    GROUP BY ALL
    HAVING count(*) FILTER (waterfall_failure_step <> '99. Passed Underwriting Waterfall') = 0
)
SELECT business_date, customer_id, feed AS campaign_segment,
    CASE WHEN feed = 'BAU' THEN 'BAU' ELSE category END AS campaign_category, risk_group,
    CASE WHEN feed <> 'Weekly' THEN w.ews_calibrated_scores_bin END AS ews_calibrated_scores_bin
FROM whitelist_history w
WHERE business_date >= DATE '2025-01-01' AND customer_id IS NOT NULL AND feed IN ('BAU', 'CT', 'Weekly')
    AND waterfall_failure_step = '99. Passed Underwriting Waterfall' AND flag_offer_upload = 'Yes'
    AND NOT (feed = 'BAU' AND EXISTS (
        FROM tested t WHERE t.customer_id = w.customer_id AND t.business_date = w.business_date
    ))
QUALIFY row_number() OVER (
    PARTITION BY customer_id, business_date
    ORDER BY feed, category NULLS LAST, risk_group NULLS LAST, w.ews_calibrated_scores_bin NULLS LAST
) = 1
