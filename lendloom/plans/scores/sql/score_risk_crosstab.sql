-- uses: propensity_score_consolidation
WITH matched AS (
    SELECT s.*, r.calibrated_score_bin, if(last_day(r.scored_at) < last_day(s.period), 1, 2) AS match_tier
    FROM propensity_score_consolidation s
    JOIN risk_scores r
        ON r.customer_id = s.customer_id AND r.model_name = 'ews' AND r.scored_at::DATE <= last_day(s.period)
    QUALIFY rank() OVER (
        PARTITION BY s.customer_id, s.period
        ORDER BY match_tier, last_day(r.scored_at) DESC, r.calibrated_score NULLS FIRST,
            r.calibrated_score_bin NULLS FIRST
    ) = 1
)
SELECT period, source, match_tier, propensity_score_bin, calibrated_score_bin, flag_takeup,
    count(DISTINCT customer_id) AS customers
FROM matched
GROUP BY ALL
