-- uses: propensity_score_consolidation
WITH rates AS (
    SELECT source, propensity_score_bin, count(DISTINCT customer_id) AS total_customers,
        count(DISTINCT customer_id) FILTER (flag_takeup = 1) AS customers_disbursed,
        100 * customers_disbursed / total_customers AS take_up_rate_pct
    FROM propensity_score_consolidation
    WHERE propensity_score_bin IS NOT NULL
    GROUP BY source, propensity_score_bin
)
SELECT *, lag(take_up_rate_pct) OVER (PARTITION BY source ORDER BY propensity_score_bin) AS previous_rate_pct,
    take_up_rate_pct > previous_rate_pct AS rises
FROM rates
