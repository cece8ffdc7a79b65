-- uses: eligible_offer_panel, propensity_score_consolidation
WITH matched AS (
    SELECT p.business_date, p.customer_id, if(last_day(period) < business_date, 1, 2) AS match_tier,
        split_tagging, propensity_score_bin, p.flag_takeup
    FROM eligible_offer_panel p
    JOIN propensity_score_consolidation s ON s.customer_id = p.customer_id AND period <= business_date
    WHERE is_carry_over_offer = 1 AND model_iteration = 'iter5' AND propensity_score_bin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_date, p.customer_id
        ORDER BY match_tier, last_day(period) DESC, propensity_score_bin, split_tagging
    ) = 1
)
SELECT * EXCLUDE (customer_id), count(DISTINCT customer_id) AS customers
FROM matched
GROUP BY ALL
