-- uses: collection_features
SELECT cohort_month,
    CASE WHEN calls > 50 THEN '51+' WHEN calls > 10 THEN '11-50' WHEN calls > 0 THEN '1-10'
        ELSE '0' END AS intensity,
    count(DISTINCT customer_id) AS bad_customers, count(*) FILTER (acct_3dpd_max = 0) AS recovered,
    count(*) FILTER (acct_3dpd_max > 0) AS still_delinquent,
    100 * recovered / nullif(bad_customers, 0) AS recovery_rate_pct,
    avg(calls) FILTER (acct_3dpd_max = 0) AS avg_calls_recovered,
    avg(calls) FILTER (acct_3dpd_max > 0) AS avg_calls_delinquent,
    avg(rpc_total_calls) FILTER (acct_3dpd_max = 0) AS avg_rpc_recovered,
    avg(rpc_total_calls) FILTER (acct_3dpd_max > 0) AS avg_rpc_delinquent
FROM (SELECT *, pred_total_calls + manual_total_calls AS calls FROM collection_features)
WHERE flag_bad_customer = 1
GROUP BY cohort_month, intensity
