-- uses: collection_features
WITH loans AS (
    SELECT *, pred_total_calls + manual_total_calls AS calls, total_notif_sent AS sent,
        total_notif_read AS seen, rpc_total_calls AS rpc
    FROM collection_features
), banded AS (
    SELECT *, unnest(['calls', 'sent', 'rpc', 'channel', 'dialer', 'engaged', 'reading', 'timing']) AS cut,
        unnest([
            CASE WHEN calls > 100 THEN '101+' WHEN calls > 50 THEN '51-100' WHEN calls > 10 THEN '11-50'
                WHEN calls > 0 THEN '1-10' ELSE '0' END,
            CASE WHEN sent > 5 THEN '6+' WHEN sent > 2 THEN '3-5' WHEN sent > 0 THEN '1-2' ELSE '0' END,
            CASE WHEN rpc > 15 THEN '16+' WHEN rpc > 5 THEN '6-15' WHEN rpc > 0 THEN '1-5' ELSE '0' END,
            ['none', 'calls', 'notifications', 'both'][1 + sign(calls) + 2 * sign(sent)],
            ['none', 'predictive', 'manual', 'both'][1 + sign(pred_total_calls) + 2 * sign(manual_total_calls)],
            if(rpc + seen > 0, 'yes', 'no'),
            if(sent = 0, 'unsent', CASE seen WHEN 0 THEN 'unread' WHEN sent THEN 'fully' ELSE 'partly' END),
            if(first_call_before_due IS NULL, if(first_call_after_due IS NULL, 'none', 'late'), 'early')
        ]) AS band
    FROM loans
)
SELECT cut, band, payment_outcome, flag_bad_customer, cohort_month, count(*) AS loans,
    count(DISTINCT customer_id) AS customers, avg(calls) AS avg_calls, avg(sent) AS avg_sent,
    avg(plafond) AS avg_plafond, 100 * sum(seen) / nullif(sum(sent), 0) AS read_rate_pct,
    100 * sum(rpc) / nullif(sum(calls), 0) AS rpc_rate_pct
FROM banded
GROUP BY ALL
