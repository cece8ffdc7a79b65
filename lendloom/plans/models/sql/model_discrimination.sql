WITH ranked AS (
    SELECT feed, split_tagging, flag_takeup, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        sum(flag_takeup) OVER by_score / nullif(sum(flag_takeup) OVER whole, 0)
            - sum(1 - flag_takeup) OVER by_score / nullif(sum(1 - flag_takeup) OVER whole, 0) AS gap
    FROM propensity_feeds
    WHERE flag_takeup IN (0, 1) AND scores BETWEEN 0 AND 1
    WINDOW whole AS (PARTITION BY feed, split_tagging),
        by_score AS (PARTITION BY feed, split_tagging ORDER BY scores)
), measured AS (
    SELECT feed, split_tagging, count(*) AS scored, sum(flag_takeup)::BIGINT AS takeups,
        (sum(mid_rank * flag_takeup) - takeups * (takeups + 1) / 2)
            / nullif(takeups * (scored - takeups), 0) AS auc,
        2 * auc - 1 AS gini, max(abs(gap)) AS ks
    FROM ranked
    GROUP BY feed, split_tagging
)
SELECT m.*, baseline.auc - m.auc AS auc_drop
FROM measured m
LEFT JOIN measured baseline
    ON baseline.feed = split_part(m.feed, '_', 1) || '_dev' AND baseline.split_tagging = 'train'
