-- uses: propensity_score_consolidation
SELECT a.propensity_score_bin AS iter5_bin, b.propensity_score_bin AS iter6_bin, count(*) AS pairs,
    100 * pairs / sum(pairs) OVER () AS pct
FROM propensity_score_consolidation a
JOIN propensity_score_consolidation b USING (customer_id, period)
WHERE a.model_iteration = 'iter5' AND b.model_iteration = 'iter6'
GROUP BY iter5_bin, iter6_bin
