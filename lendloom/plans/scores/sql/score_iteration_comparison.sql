-- uses: propensity_score_consolidation
SELECT model_iteration, propensity_score_bin, count(*) AS score_rows, min(period) AS first_period,
    max(period) AS last_period,
    100 * score_rows / sum(score_rows) OVER (PARTITION BY model_iteration) AS pct_of_iteration
FROM propensity_score_consolidation
GROUP BY model_iteration, propensity_score_bin
