WITH ranked AS (
    SELECT feed, scores, flag_takeup, avg(flag_takeup) OVER (PARTITION BY feed) AS feed_rate,
        10 * (rank() OVER (PARTITION BY feed ORDER BY scores) - 1)
            // count(*) OVER (PARTITION BY feed) AS decile
    FROM propensity_feeds
    WHERE flag_takeup IN (0, 1) AND scores BETWEEN 0 AND 1
), deciles AS (
    SELECT feed, decile::INT AS decile, count(*) AS scored, sum(flag_takeup)::BIGINT AS takeups,
        min(scores) AS min_score, max(scores) AS max_score, avg(flag_takeup) AS takeup_rate,
        nullif(feed_rate, 0) AS feed_rate
    FROM ranked
    GROUP BY ALL
)
SELECT * EXCLUDE (feed_rate), takeup_rate / feed_rate AS lift,
    sum(takeups) OVER from_top / sum(scored) OVER from_top / feed_rate AS cumulative_lift,
    sum(takeups) OVER from_top / nullif(sum(takeups) OVER (PARTITION BY feed), 0) AS captured,
    takeup_rate / nullif(first(takeup_rate) OVER (PARTITION BY feed ORDER BY decile), 0) AS ratio_to_lowest
FROM deciles
WINDOW from_top AS (PARTITION BY feed ORDER BY decile DESC)
