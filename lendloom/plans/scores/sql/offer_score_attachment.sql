-- uses: offer_base_snapshot, propensity_score_consolidation
SELECT o.business_date, o.loan_offer_id, o.customer_id, o.source, s.propensity_score, s.propensity_score_bin,
    s.model_iteration,
    CASE WHEN propensity_score_bin >= 7 THEN 'High (7-9)' WHEN propensity_score_bin >= 3 THEN 'Medium (3-6)'
        WHEN propensity_score_bin >= 0 THEN 'Low (0-2)' ELSE 'No Score' END AS propensity_tier
FROM offer_base_snapshot o
LEFT JOIN propensity_score_consolidation s
    ON s.customer_id = o.customer_id AND s.source = o.source
    AND last_day(s.period) = last_day(o.business_date)
QUALIFY row_number() OVER (
    PARTITION BY o.business_date, o.loan_offer_id
    ORDER BY period DESC, propensity_score DESC NULLS LAST, propensity_score_bin DESC NULLS LAST,
        model_iteration
) = 1
