-- uses: application_events
SELECT partner_id, product_code, count(DISTINCT application_id) AS applications,
    count(DISTINCT application_id) FILTER (status IN ('ACTIVATED', 'Approve')) AS approved,
    100 * approved / applications AS approval_rate_pct, min(event_time::DATE) AS first_date,
    max(event_time::DATE) AS last_date
FROM application_events
WHERE application_id IS NOT NULL
GROUP BY partner_id, product_code
