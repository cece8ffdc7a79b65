WITH numbers AS (
    SELECT feed, flag_takeup,
        unnest(['balance_min_1m', 'app_events_1m', 'transfers_3m', 'bureau_utilisation', 'bureau_active_loans'])
            AS feature,
        nullif(
            unnest([balance_min_1m, app_events_1m, transfers_3m, bureau_utilisation, bureau_active_loans]),
            'nan'::DOUBLE
        ) AS number
    FROM propensity_feeds
    WHERE flag_takeup IN (0, 1)
), binned AS (
    SELECT feed, flag_takeup, feature,
        CASE WHEN number IS NOT NULL THEN
            10 * (rank() OVER (PARTITION BY feed, feature ORDER BY number NULLS LAST) - 1)
                // count(number) OVER (PARTITION BY feed, feature)
        END::VARCHAR AS bin
    FROM numbers
    UNION ALL
    SELECT feed, flag_takeup, 'device_make', device_make FROM propensity_feeds WHERE flag_takeup IN (0, 1)
), bins AS (
    SELECT feed, feature, bin, count(*) FILTER (flag_takeup = 1) AS goods,
        count(*) FILTER (flag_takeup = 0) AS bads,
        nullif(goods, 0) / sum(goods) OVER (PARTITION BY feed, feature) AS g,
        nullif(bads, 0) / sum(bads) OVER (PARTITION BY feed, feature) AS b
    FROM binned
    GROUP BY feed, feature, bin
)
SELECT feed, feature, bin, goods, bads, 100 * bads / (goods + bads) AS bad_rate_pct, ln(g / b) AS woe,
    coalesce(sum((g - b) * woe) OVER (PARTITION BY feed, feature), 0) AS iv
FROM bins
