SELECT customer_id, strftime(business_date, '%Y-%m') AS list_month, count(*) AS row_count,
    count(DISTINCT business_date) AS list_dates, list(DISTINCT feed ORDER BY feed) AS segments,
    count(DISTINCT feed) > 1 AS conflicting
FROM whitelist_history
WHERE business_date >= DATE '2025-01-01' AND customer_id IS NOT NULL
    AND waterfall_failure_step = '99. Passed Underwriting Waterfall' AND flag_offer_upload = 'Yes'
GROUP BY ALL
HAVING count(*) > 1
