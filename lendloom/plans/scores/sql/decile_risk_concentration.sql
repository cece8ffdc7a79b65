-- uses: propensity_score_consolidation
SELECT source, propensity_score_bin, count(*) AS scored,
    100 * count(*) FILTER (customer_risk_status = 'HIGH') / scored AS high_pct,
    100 * count(*) FILTER (customer_risk_status = 'MEDIUM') / scored AS medium_pct,
    100 * count(*) FILTER (customer_risk_status = 'LOW') / scored AS low_pct,
    CASE propensity_score_bin WHEN 9 THEN high_pct < 20 AND low_pct > 50 WHEN 8 THEN high_pct < 15
        ELSE high_pct <= 30 END AS passes
FROM (SELECT DISTINCT source, customer_id, period, propensity_score_bin FROM propensity_score_consolidation) s
LEFT JOIN customer_snapshots c
    ON c.customer_id = s.customer_id AND c.business_date = last_day(s.period - INTERVAL 1 MONTH)
WHERE propensity_score_bin IS NOT NULL
GROUP BY source, propensity_score_bin
