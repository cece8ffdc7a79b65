-- uses: collection_features
WITH names AS (
    SELECT unnest(range(1, 9)) AS place, unnest([
        'pred_total_calls', 'manual_total_calls', 'rpc_total_calls', 'total_notif_sent', 'total_notif_read',
        'ews_score', 'device_score', 'acct_3dpd_max'
    ]) AS name
), vectors AS (
    SELECT [
        pred_total_calls, manual_total_calls, rpc_total_calls, total_notif_sent, total_notif_read, ews_score,
        device_score, acct_3dpd_max
    ] AS v
    FROM collection_features
)
SELECT a.name AS feature_a, b.name AS feature_b, count(v) AS loans,
    CASE WHEN count(DISTINCT v[a.place]) > 1 AND count(DISTINCT v[b.place]) > 1
        THEN corr(v[a.place], v[b.place]) END AS correlation
FROM names a
JOIN names b ON true
LEFT JOIN vectors ON v[a.place] IS NOT NULL AND v[b.place] IS NOT NULL
GROUP BY ALL
