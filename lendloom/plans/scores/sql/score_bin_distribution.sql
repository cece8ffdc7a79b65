-- uses: propensity_score_consolidation
WITH cells AS (
    SELECT strftime(period, '%Y-%m') AS score_month, source, split_tagging, propensity_score_bin,
        count(DISTINCT customer_id) AS customers
    FROM propensity_score_consolidation
    GROUP BY ALL
)
SELECT *,
    100 * customers / sum(customers) OVER (PARTITION BY score_month, source, split_tagging) AS pct_of_month,
    pct_of_month > 20 OR pct_of_month < 5 AS red_flag
FROM cells
