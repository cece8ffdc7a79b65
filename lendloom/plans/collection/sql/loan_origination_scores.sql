-- uses: collection_population
WITH chosen AS (
    SELECT DISTINCT ON (deal_reference, model_name)
        deal_reference, model_name, calibrated_score, calibrated_score_bin
    FROM collection_population p
    LEFT JOIN risk_scores r ON r.customer_id = p.customer_id AND r.scored_at::DATE <= p.facility_start_date
    ORDER BY scored_at DESC, calibrated_score DESC NULLS LAST, calibrated_score_bin NULLS LAST
)
SELECT deal_reference, max(calibrated_score) FILTER (model_name = 'ews') AS ews_score,
    max(calibrated_score) FILTER (model_name = 'device') AS device_score,
    max(calibrated_score_bin) FILTER (model_name = 'bureau') AS risk_group
FROM chosen
GROUP BY ALL
