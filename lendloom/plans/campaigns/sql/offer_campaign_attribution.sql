-- uses: offer_demographics, monthly_segments
WITH nearby AS (
    SELECT o.*, s.* EXCLUDE (customer_id), date_diff('month', o.business_date, s.month_end)::INT AS months,
        list_position([0, -1, 1, -2], months) AS place,
        CASE WHEN product_code = 'DL09' THEN 'Open Market' WHEN product_code IS NULL THEN 'Unknown'
            ELSE 'Employee and Partner Payroll' END AS by_product
    FROM offer_demographics o
    LEFT JOIN monthly_segments s
        ON s.customer_id = o.customer_id AND date_diff('month', o.business_date, s.month_end) BETWEEN -2 AND 1
)
SELECT business_date, loan_offer_id, customer_id,
    coalesce(any_value(campaign_segment ORDER BY place), by_product) AS campaign_segment,
    coalesce(any_value(campaign_category ORDER BY place), by_product) AS campaign_category,
    any_value(risk_group ORDER BY place) AS risk_group,
    any_value(ews_calibrated_scores_bin ORDER BY place) AS ews_calibrated_scores_bin,
    any_value(months ORDER BY place) AS matched_offset
FROM nearby
GROUP BY business_date, loan_offer_id, customer_id, by_product
