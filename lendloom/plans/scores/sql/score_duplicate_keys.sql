-- uses: propensity_score_consolidation
SELECT source, customer_id, period, count(*) AS row_count
FROM propensity_score_consolidation
GROUP BY ALL
HAVING count(*) > 1
