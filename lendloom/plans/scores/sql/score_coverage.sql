-- uses: offer_base_snapshot, propensity_score_consolidation
SELECT o.business_date, o.source, o.product_code, count(DISTINCT o.customer_id) AS customers,
    count(DISTINCT s.customer_id) AS customers_with_score,
    customers - customers_with_score AS customers_without_score,
    100 * customers_with_score / customers AS coverage_pct
FROM offer_base_snapshot o
LEFT JOIN propensity_score_consolidation s
    ON s.customer_id = o.customer_id AND s.source = o.source
    AND last_day(s.period) = last_day(o.business_date) AND s.propensity_score_bin IS NOT NULL
GROUP BY o.business_date, o.source, o.product_code
