-- uses: offer_history_features, app_activity_feature_table, transaction_feature_table, balance_feature_table
WITH offers AS (
    SELECT *, (date_trunc('month', business_date) - INTERVAL 1 DAY)::DATE AS feature_date
    FROM eligible_offer_panel
    JOIN offer_history_features USING (business_date, customer_id)
    WHERE is_carry_over_offer = 1
), paid AS (
    SELECT feature_date, customer_id, sum(transactions)::BIGINT AS transactions
    FROM transaction_feature_table
    WHERE window_months = 1
    GROUP BY ALL
)
SELECT business_date, customer_id,
    CASE WHEN business_date < DATE '2025-06-01' THEN 'train' WHEN business_date < DATE '2025-07-01' THEN 'test'
        ELSE 'oot' END AS split_tagging,
    flag_takeup, rejection_count, days_since_first_offer, previous_scores_bin, coalesce(sessions, 0) AS sessions_1m,
    coalesce(transactions, 0) AS transactions_1m, balance_latest, latest_over_avg
FROM offers
LEFT JOIN (FROM app_activity_feature_table WHERE window_months = 1) USING (feature_date, customer_id)
LEFT JOIN paid USING (feature_date, customer_id)
LEFT JOIN (FROM balance_feature_table WHERE window_months = 3 AND all_types) USING (feature_date, customer_id)
