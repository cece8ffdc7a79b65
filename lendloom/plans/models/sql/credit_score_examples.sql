WITH finances AS (
    SELECT DISTINCT ON (customer_id) customer_id, raw_features.monthly_income, raw_features.debt_ratio
    FROM risk_scores
    WHERE model_name = 'ews' AND isfinite(raw_features.monthly_income) AND isfinite(raw_features.debt_ratio)
    ORDER BY scored_at, raw_features.monthly_income, raw_features.debt_ratio
)
SELECT customer_id, (2025 - year(max(date_of_birth)))::INT AS age, monthly_income, debt_ratio,
    max(if(days_past_due > 30, 1, 0)) AS default_flag
FROM finances
JOIN customer_snapshots USING (customer_id)
JOIN loan_snapshots ON lfs_customer_id = customer_id
WHERE date_of_birth IS NOT NULL
GROUP BY ALL
