-- uses: feature_woe_iv
SELECT feed, feature, count(*) AS bins, iv,
    CASE WHEN iv >= 0.5 THEN 'very strong' WHEN iv >= 0.3 THEN 'strong' WHEN iv >= 0.1 THEN 'medium'
        WHEN iv >= 0.02 THEN 'weak' ELSE 'none' END AS predictive_power,
    rank() OVER (PARTITION BY feed ORDER BY round(iv, 9) DESC)::INT AS place
FROM feature_woe_iv
GROUP BY feed, feature, iv
