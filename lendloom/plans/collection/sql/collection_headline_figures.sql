-- uses: collection_features
SELECT unnest(range(1, 9))::INT AS position,
    unnest([
        'loans', 'customers', 'good_customers', 'bad_customers', 'loans_without_outcome', 'avg_plafond',
        'avg_calls', 'avg_notifications'
    ]) AS metric,
    unnest([
        count(*), count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (flag_bad_customer = 0),
        count(DISTINCT customer_id) FILTER (flag_bad_customer = 1), count(*) - count(acct_3dpd_max),
        avg(plafond), avg(pred_total_calls + manual_total_calls), avg(total_notif_sent)
    ]) AS value
FROM collection_features
