SELECT feed, strftime(business_date, '%Y-%m') AS list_month, count(*) AS total_records,
    count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (has_passed) AS passed,
    count(*) FILTER (flag_offer_upload = 'Yes') AS offer_uploaded,
    count(*) FILTER (has_passed AND flag_offer_upload = 'Yes') AS passed_and_uploaded
FROM (
    SELECT *, waterfall_failure_step = '99. Passed Underwriting Waterfall' AS has_passed
    FROM whitelist_history
)
WHERE business_date >= DATE '2025-01-01'
GROUP BY ALL
