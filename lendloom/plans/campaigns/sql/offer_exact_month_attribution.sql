-- uses: offer_demographics, monthly_segments
SELECT business_date, loan_offer_id, customer_id,
    coalesce(campaign_segment, by_product) AS campaign_segment,
    coalesce(campaign_category, by_product) AS campaign_category,
    risk_group, ews_calibrated_scores_bin,
    CASE WHEN s.campaign_segment IS NOT NULL THEN 0 END AS matched_offset
FROM (
    SELECT *, last_day(business_date) AS month_end,
        CASE WHEN product_code = 'DL09' THEN 'Open Market' WHEN product_code IS NULL THEN 'Unknown'
            ELSE 'Employee and Partner Payroll' END AS by_product
    FROM offer_demographics
)
LEFT JOIN monthly_segments s USING (customer_id, month_end)
