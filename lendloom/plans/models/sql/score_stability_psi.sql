WITH feeds AS (
    SELECT feed, count(*) AS scored, histogram(scores_bin::BIGINT) AS counts
    FROM propensity_feeds
    WHERE scores_bin IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
    GROUP BY ALL
), shares AS (
    SELECT feed, scored, bin, greatest(coalesce(counts[bin], 0) / scored, 0.0001) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM feeds)
)
SELECT a.feed, a.scored, e.scored AS baseline_scored, sum((a.share - e.share) * ln(a.share / e.share)) AS psi,
    psi >= 0.25 AS unstable
FROM shares a
JOIN shares e ON e.feed = split_part(a.feed, '_', 1) || '_dev' AND e.feed <> a.feed AND e.bin = a.bin
GROUP BY a.feed, a.scored, e.scored
