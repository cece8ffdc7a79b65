-- uses: propensity_score_consolidation
SELECT period, split_tagging, propensity_score_bin, calibrated_score_bin, flag_takeup, count(*) AS score_rows
FROM propensity_score_consolidation
LEFT JOIN (
    SELECT DISTINCT ON (customer_id, appid) customer_id, appid, calibrated_score_bin
    FROM risk_scores
    WHERE model_name = 'ews'
    ORDER BY scored_at DESC, calibrated_score_bin NULLS LAST
) USING (customer_id, appid)
GROUP BY ALL
