-- uses: propensity_score_consolidation
WITH ranked AS (
    SELECT source, strftime(period, '%Y-%m') AS score_month, flag_takeup,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        sum(flag_takeup) OVER by_score / nullif(sum(flag_takeup) OVER whole, 0)
            - sum(1 - flag_takeup) OVER by_score / nullif(sum(1 - flag_takeup) OVER whole, 0) AS gap
    FROM propensity_score_consolidation
    WHERE flag_takeup IN (0, 1) AND propensity_score BETWEEN 0 AND 1
    WINDOW whole AS (PARTITION BY source, last_day(period)),
        by_score AS (PARTITION BY source, last_day(period) ORDER BY propensity_score)
), measured AS (
    SELECT source, score_month, count(*) AS scored, sum(flag_takeup)::BIGINT AS takeups,
        (sum(mid_rank * flag_takeup) - takeups * (takeups + 1) / 2)
            / nullif(takeups * (scored - takeups), 0) AS auc,
        2 * auc - 1 AS gini, max(abs(gap)) AS ks
    FROM ranked
    GROUP BY source, score_month
)
SELECT this.*, this.auc - earlier.auc AS auc_change
FROM measured this
LEFT JOIN measured earlier
    ON earlier.source = this.source AND earlier.score_month = strftime((this.score_month || '-01')::DATE - 1, '%Y-%m')
